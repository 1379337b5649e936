"""Building, maintaining and querying inverted indexes of the log."""

"""Jobs that maintain the repository catalog and join it with the log."""

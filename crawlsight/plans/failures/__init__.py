"""Jobs that analyze where, when and why requests fail."""

"""The thirteen standard questions about a log, as individual queries and as reports."""

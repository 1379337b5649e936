"""Column expressions for log lines, messages, requests and times, using only Spark built-ins."""

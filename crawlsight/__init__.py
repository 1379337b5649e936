"""Spark jobs that load, index and analyse the logs of a fleet of API crawlers."""

__version__ = "0.1.0"

"""Crawler traffic analysis: coverage, timing, performance and efficiency."""

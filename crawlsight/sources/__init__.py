"""Readers and writers: raw files, input tables, stored results and scratch space."""

"""Readers and writers for recorded input tables, raw feed files and job output tables."""

"""Windowed analytics on taxi and text feeds, for Spark tables and streams."""

__version__ = "0.1.0"

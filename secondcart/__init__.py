"""Repeat-purchase analytics for marketplace data, on Spark."""

__version__ = "0.1.0"

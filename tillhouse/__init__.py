"""Tillhouse cleans raw retail order feeds and builds a star schema with PySpark."""

__version__ = "0.1.0"

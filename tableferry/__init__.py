"""Migrate tables to a new schema with Spark and validate the results."""

__version__ = "0.1.0"

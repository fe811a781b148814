"""Plinth: prepare, query and tile building footprints and boundaries on Apache Spark."""

__version__ = "0.1.0"

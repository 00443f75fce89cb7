"""Earshot: brand and product mention monitoring for social posts, on Apache Spark."""

__version__ = "0.1.0"

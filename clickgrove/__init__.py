"""Spark pipelines from raw events to monitored predictions."""

__version__ = "0.1.0"

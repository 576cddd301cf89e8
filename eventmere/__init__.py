"""Spark jobs that process e-commerce events across files, tables, a data lake, topics and queues."""

__version__ = "0.1.0"

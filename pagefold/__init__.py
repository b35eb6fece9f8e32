"""Spark jobs that turn a web archive into search documents, events, histories and link graphs."""

__version__ = "0.1.0"

"""Spark pipelines that ingest web text into a single table and monitor it for threats."""

__version__ = "0.1.0"

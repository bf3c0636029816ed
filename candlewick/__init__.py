"""Price bar analytics and ingestion on PySpark."""

__version__ = "0.1.0"

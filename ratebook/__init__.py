"""Ingest, flatten and compare the negotiated rates that health payers publish, on Spark."""

__version__ = "0.1.0"

"""Spark back-office reporting for a scooter rental service: fine reports, partner digests and data quality checks."""

__version__ = "0.1.0"

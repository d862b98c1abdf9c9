"""Ingestion, warehousing, analysis and forecasting of hourly air-quality data on Spark."""

__version__ = "0.1.0"

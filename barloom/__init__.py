"""Daily market data on Spark: ingestion, models, data quality checks and a point-in-time feature store."""

__version__ = "0.1.0"

"""Trading-card market analytics on Spark: feed ingestion, price history, demand and reports."""

__version__ = "0.1.0"

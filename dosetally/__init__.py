"""PySpark reporting, ingestion, data quality checks and forecasts for vaccination campaign data."""

__version__ = "0.1.0"

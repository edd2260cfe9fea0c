"""Warehouse, growth analytics and churn models for a trading platform, on Apache Spark."""

__version__ = "0.1.0"

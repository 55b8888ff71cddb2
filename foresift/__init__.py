"""Spark DataFrame jobs for ranking, matching, forecasting and decision support on large tables."""

__version__ = "0.1.0"

"""Incremental loading, diagnostics and forecasting for monthly salary series."""

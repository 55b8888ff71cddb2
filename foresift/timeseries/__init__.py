"""Operators for processing many monthly time series in parallel.

A series table has one row per series and month. Series length is bounded by the date range, regardless of
the raw row count, so each series fits in a window partition or an array. Work is parallelized across series.
"""

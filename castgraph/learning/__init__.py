"""Forecasting, recommendation and clustering models fitted on the collaboration graph."""

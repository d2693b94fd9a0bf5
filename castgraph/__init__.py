"""Collaboration graph analytics on Spark, from raw credit lists to shortest-path distances."""

__version__ = "0.1.0"

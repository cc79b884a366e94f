"""Skyledger: an on-time flight warehouse on Spark, from raw CSV files to dashboards and delay models."""

__version__ = "0.1.0"

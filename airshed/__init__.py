"""Hourly weather and air-quality analytics for many stations, on Apache Spark."""

__version__ = "0.1.0"

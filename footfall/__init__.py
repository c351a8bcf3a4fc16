"""Ridership forecasts from cumulative fare-gate counters, on Apache Spark."""

__version__ = "0.1.0"

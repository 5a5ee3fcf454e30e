"""Spark jobs and reports for analyzing subway disruptions alongside weather data."""

__version__ = "0.1.0"

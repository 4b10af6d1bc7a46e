"""Geo-analytics for the event log of a social network, built on Spark DataFrames."""

__version__ = "0.1.0"

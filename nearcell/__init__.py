"""Proximity and data-quality analytics on daily customer locations and events, built on Spark."""

__version__ = "0.1.0"

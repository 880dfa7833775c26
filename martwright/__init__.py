"""Spark warehouse loads, checks and reports for restaurant visits and sports-video viewing."""

__version__ = "0.1.0"

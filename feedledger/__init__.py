"""Fetch, load, audit and validate daily exchange-rate files and polled JSON feeds on Spark."""

__version__ = "0.1.0"

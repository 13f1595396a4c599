"""Spark jobs that turn a web shop's event log into baskets, profiles and cart campaigns."""

__version__ = "0.1.0"

"""Trending hashtags, word counts, archives and topic relays for message feeds, on Spark."""

__version__ = "0.2.0"

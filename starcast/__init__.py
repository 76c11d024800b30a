"""Starcast: profile star ratings, predict the missing ones and blend the predictions on Spark."""

__version__ = "0.1.0"

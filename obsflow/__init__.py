"""Spark jobs that clean, aggregate, cross-check and analyse archives of daily weather observations."""

__version__ = "0.1.0"

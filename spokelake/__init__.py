"""Load, maintain and analyse the trip records of a docked bicycle hire service on Spark."""

__version__ = "0.1.0"

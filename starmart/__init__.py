"""Build, validate and report on a star schema of vehicle sales with Spark."""

__version__ = "0.1.0"

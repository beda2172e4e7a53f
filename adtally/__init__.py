"""Load, validate and report on daily advertising metrics with Spark."""

__version__ = "0.1.0"

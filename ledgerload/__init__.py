"""Load, validate and report on a bank's warehouse data with Apache Spark."""

__version__ = "0.1.0"

"""Load, validate, report on and publish airline operations data with PySpark."""

__version__ = "0.1.0"

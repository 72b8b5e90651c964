"""Load, validate, aggregate and screen health-insurance claims with PySpark."""

__version__ = "0.1.0"

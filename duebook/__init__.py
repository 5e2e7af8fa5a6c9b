"""Duebook: a consumer lender's loan and payment warehouse, built with PySpark."""

__version__ = "0.1.0"

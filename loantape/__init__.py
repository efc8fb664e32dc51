"""Loan and property time series from securitization filings, built with Spark."""

__version__ = "0.1.0"

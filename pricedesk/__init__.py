"""Pricing-desk analytics for an online grocer, built on PySpark."""

from pricedesk.settings import Settings
from pricedesk.sources.reader import Sources

__version__ = "0.3.0"

__all__ = ["Settings", "Sources"]

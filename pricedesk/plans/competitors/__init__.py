"""Competitor pages, their prices, and how they relate to our products."""

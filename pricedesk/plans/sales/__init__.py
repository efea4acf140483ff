"""Transformations from order lines to daily sales, allocated prices and price history."""

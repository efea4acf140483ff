"""App search analytics and search-to-product attribution."""

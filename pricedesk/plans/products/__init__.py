"""The product dimension and the packs built from it."""

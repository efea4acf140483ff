"""Unit cost history and its impact on margins and prices."""

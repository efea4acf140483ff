"""Domain-independent DataFrame operators that preserve parallelism on skewed keys."""

"""Group rare spelling variants under frequent words at edit distance one.

``kd_tree`` indexes words by letter counts, ``neighbours`` distributes the search with Spark and
verifies the candidates' edit distance, and ``variants`` selects each word's preferred form and root.
"""

"""Text quality scoring based on the most similar labelled texts.

``terms`` counts word and shape features, ``latent`` reduces those counts to a few latent semantic
dimensions, and ``classifier`` scores the resulting vectors with k-nearest neighbours.
"""

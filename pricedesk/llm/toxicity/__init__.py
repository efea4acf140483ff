"""Toxicity scoring with weak supervision.

``cues`` counts lexicon and pattern matches in texts, ``mining`` extracts additional lexicons from
labelled examples, ``voters`` converts the counts to votes, ``label_model`` aggregates the votes
into labels, and ``classifier`` trains a linear model on those labels and applies it.
"""

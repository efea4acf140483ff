"""Collocation mining: find phrases whose words co-occur far more often than expected by chance.

``counting`` counts all frequent phrases with one external sort, ``streams`` scans them in prefix
and suffix order to get the counts of each phrase's subphrases and extensions, and ``mining``
scores and ranks them. No count table is ever held in memory or broadcast.
"""

"""Exact and fuzzy record linkage of clubs and players across the two sources, which share no id."""

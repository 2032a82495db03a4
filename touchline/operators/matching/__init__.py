"""Fuzzy name matching across sources with no shared id.

Candidates always come from an equi-join on signatures that every matching pair is guaranteed to share,
so no match is missed and no cross join is needed.
"""

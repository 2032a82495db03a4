"""Validate the studies' findings with per-club, out-of-sample, robust and machine learning models."""

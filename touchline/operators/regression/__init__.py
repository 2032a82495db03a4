"""Fit linear models for all groups of a table at once.

Rows stay in the JVM, where a single scan aggregates each group to its means and centred cross
products. Only these sufficient statistics are passed to NumPy, which solves each model inside a task.
"""

"""Generic DataFrame operators with no football-specific logic.

All operators assume skewed data, where one key or group may hold a third of the rows. Order-dependent
operators take explicit ordering columns, and every statistic takes its grouping columns as `by`.
"""

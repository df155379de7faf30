"""Domain-independent DataFrame operators.

The operators are designed for skewed data, where one key may account for a third of all rows:
groups are partially aggregated before the shuffle, and window partitions are bounded in size.
"""

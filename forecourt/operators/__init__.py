"""Reusable DataFrame transformations for building jobs.

All operators assume keys may be skewed: they pre-aggregate before shuffling and split groups that
are too large for a single task.
"""

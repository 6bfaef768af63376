"""Reusable DataFrame operators: change feeds, versions, keys, ranges, layout, protection."""

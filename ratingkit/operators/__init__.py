"""Reusable DataFrame operators of the rating analysis."""

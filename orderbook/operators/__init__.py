"""Reusable DataFrame transformations that the jobs compose."""

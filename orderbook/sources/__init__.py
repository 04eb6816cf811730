"""Readers for the billing tables, and writers for results and intermediate data."""

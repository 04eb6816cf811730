"""Maintenance jobs that write new versions of the billing tables without modifying their input in place."""

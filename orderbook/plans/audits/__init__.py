"""Data quality checks for controllers and auditors: omissions, double counting and invalid source data."""

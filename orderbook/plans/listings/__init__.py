"""Short drill-down queries on the extracts, for investigating report figures."""

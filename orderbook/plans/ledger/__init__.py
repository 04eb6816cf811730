"""Jobs that allocate scheduled, invoiced and paid amounts to orders and fiscal years."""

"""Management metrics derived from the ledger and the billing schedules."""

"""Fleet analytics: vehicle states, ride concurrency and billing reconciliation."""

"""Reading raw feeds, landing raw snapshots and checking headers."""

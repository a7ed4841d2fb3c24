"""Call cost and outcome analytics."""

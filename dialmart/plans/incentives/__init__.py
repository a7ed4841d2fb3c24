"""Sales targets, tiered commission and pre-payout checks."""

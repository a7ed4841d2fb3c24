"""Customer purchase analytics: baskets, add-ons, cross-selling and households."""

"""Retention analysis: cancellations, net sales and activation survival."""

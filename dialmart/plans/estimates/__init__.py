"""Approximate aggregations with known error bounds, computed from bounded-size sketches."""

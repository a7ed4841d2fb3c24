"""Data quality audits that show where feeds, keys and lookups drop or duplicate sales."""

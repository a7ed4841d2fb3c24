"""Staff roster maintenance, data quality audits and sales attribution by reporting hierarchy."""

"""Reports for dashboards and executives."""

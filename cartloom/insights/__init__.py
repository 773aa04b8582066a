"""In-depth analyses of a single dataset: dashboards, campaigns, purchase cycles and co-purchase mining."""

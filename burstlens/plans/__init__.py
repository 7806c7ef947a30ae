"""Plans: bundles of named tables, reports, and end-to-end jobs."""

"""End-to-end jobs that orchestrate loading, modeling, quality checks and publishing."""

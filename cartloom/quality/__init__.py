"""Data quality: the pre-publish quality gate, diagnostic audits and acceptance tests."""

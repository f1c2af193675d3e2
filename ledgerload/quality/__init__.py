"""Data quality checks for feeds, since loads do not enforce key or cross-row constraints."""

"""Data-quality checks, audits and source profiles."""

"""Staging, the star schema and the reports on top of it."""

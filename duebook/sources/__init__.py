"""Readers for source files and raw tables, and storage for warehouse tables."""

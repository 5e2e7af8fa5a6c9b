"""Batch jobs that build and incrementally update the warehouse."""

"""Structured Streaming jobs that consume the payment and loan feeds."""

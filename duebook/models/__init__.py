"""Risk, pricing, segmentation and anomaly models."""

"""Time-series, per-area and cross-dimensional analyses that supplement the three reports."""

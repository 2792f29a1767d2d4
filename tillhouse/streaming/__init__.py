"""Incremental processing: triggered streams and tables updated one micro-batch at a time."""

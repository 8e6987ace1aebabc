"""Structured Streaming jobs driven by delivery manifests."""

"""Streaming versions of the web-log jobs: state kept across micro-batches."""

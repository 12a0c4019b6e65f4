"""Streaming jobs that keep results current as rows and requests arrive."""

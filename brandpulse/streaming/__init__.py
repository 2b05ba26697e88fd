"""Streaming jobs over the upload log, requests and landing folders."""

"""Preparing text for training language models: counting, filtering, de-duplicating, mixing, storing."""

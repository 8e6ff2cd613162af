"""Preparing text collections for training language models."""

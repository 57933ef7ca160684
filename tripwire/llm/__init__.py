"""Preparing text and embedding corpora for training language models."""

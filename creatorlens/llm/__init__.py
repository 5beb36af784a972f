"""Preparation of text, web pages and vectors for training language models."""

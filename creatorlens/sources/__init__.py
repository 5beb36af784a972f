"""Readers for the stored tables, seed files and landed API responses."""

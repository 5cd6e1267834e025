"""Readers of the raw exports and writers of the stored layers."""

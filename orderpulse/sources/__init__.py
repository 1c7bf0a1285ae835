"""Readers of the order tables."""

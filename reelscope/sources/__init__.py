"""Readers of raw deliveries and stored tables."""

"""Readers for the raw inputs and the store that holds written tables."""

"""Prices by make, model, year and city."""

"""Listing cleaning and data quality reports."""

"""Price bands, days on market and description words."""

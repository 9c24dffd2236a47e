"""Readers: object tables, exported result pages, the landing zone and
tab-separated text."""

"""Homeless student counts from scraped web reports."""

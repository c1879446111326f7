"""Analyses that combine school, student homelessness and broadband data."""

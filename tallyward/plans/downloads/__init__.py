"""Load downloaded files into typed tables."""

"""Doubled-up and homeless population estimates from household microdata and student counts."""

"""Broadband coverage by school district, computed from two polygon layers."""

"""School enrollment, segregation and chronic absence."""

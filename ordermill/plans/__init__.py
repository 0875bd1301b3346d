"""End-to-end jobs built from the operators: report runs and loads into stored tables."""

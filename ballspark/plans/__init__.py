"""End-to-end jobs that chain operators and write their results as tables."""

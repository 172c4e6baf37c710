"""End-to-end jobs that chain operators and models and write their results."""

"""End-to-end jobs that read inputs, apply operators and write the results."""

"""Unit tests for operators, sources, sinks and jobs, using small inline datasets."""

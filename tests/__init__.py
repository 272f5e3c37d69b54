"""Tests for the restitch library."""

"""Readers for database restores, catalogs, text exports and broker messages."""

"""Test each built-in query against reference SQL, a brute-force implementation, or its stated error bounds."""

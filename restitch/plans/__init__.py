"""Table plans derived from the source database's catalog: which tables to compare, and on which key."""

"""Predefined jobs for one database, each taking a Spark session and a data directory.

`restitch.queries.database` describes the directory layout. These functions only select inputs, settings and output
columns; use them as a starting point when adapting the library to another database. Jobs that write data do so
in a new directory under ``spark.checkpoint.dir``.
"""

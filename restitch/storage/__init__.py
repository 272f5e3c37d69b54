"""Directories and Parquet tables on the cluster's shared file system."""

"""Whole jobs and named queries. Every query function takes ``(spark, root)``, where ``root``
is the folder holding the stored tables, and returns a DataFrame."""

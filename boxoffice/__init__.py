"""Ticketing analytics on Spark: catalog, revenue, request processing and integrity jobs.

Entry points are in :mod:`boxoffice.jobs` (one function per job, taking a
SparkSession and the folder holding the tables) and ``python -m boxoffice``.
"""

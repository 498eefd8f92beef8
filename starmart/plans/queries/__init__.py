"""Queries that run each load on a data directory in a sandbox warehouse and return its output.

Every public function here takes ``(spark, data_dir)``. The ``sql`` directory has plain SQL queries
that produce the same results, including surrogate keys.
"""

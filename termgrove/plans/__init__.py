"""Batch jobs that read tables, apply operators, publish their changes and return a result.

Every job is called as ``job(spark, data_dir, store_dir=None, ...)``; see
``termgrove.sources.workspace.Workspace`` for the two directories. The ``sql`` directory contains
reference implementations in plain SQL, which the tests compare the jobs against.
"""

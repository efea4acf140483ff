"""Batch jobs, organised by domain.

Each module contains transformations, which take DataFrames or ``Sources``, and the jobs that run
them on a data directory, which take ``(spark, data_dir)``. A ``.sql`` file named after a job is
its reference implementation in plain SQL; the tests check that both give the same result.
"""

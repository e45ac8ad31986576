"""Batch reports and jobs, organized into one package per subject area.

A report is a function from DataFrames to a DataFrame; a job also takes an output directory.
Each has a ``run_<name>(spark, data_dir)`` entry point that runs it on a directory of input tables.
Where the result is expressible in SQL, ``<name>.sql`` is an independent reference query for tests.
"""

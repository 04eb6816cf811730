"""Batch jobs.

Each job takes a SparkSession and a ``source`` (a directory of Parquet extracts or an open ``Tables``
instance) and returns a DataFrame. Other parameters are keyword-only; the default year comes from ``config``.
Jobs that write output require an ``output_dir`` and own the named subdirectories they create under it.
"""

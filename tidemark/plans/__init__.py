"""Batch jobs, organized by domain.

Each module has two kinds of functions. Transformations take and return DataFrames. Jobs take
``(spark, data_dir)``, read the raw tables from ``data_dir`` and return their result; jobs that
write output also take an ``output_dir``.
"""

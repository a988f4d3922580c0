"""Batch jobs that read their input, compose operators and publish the result.

Functions that take ``(spark, data_dir)`` run on the standard tables in a data directory. Those that accept an
``output_dir`` write to a new scratch directory when it is omitted.
"""

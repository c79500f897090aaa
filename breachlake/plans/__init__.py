"""Batch jobs, organized by layer.

A job named after its result, such as ``top_countries(spark, source_dir)``, reads the raw Parquet tables in
``source_dir``. If it writes output, it also takes an ``output_dir``. Jobs that take a ``Lake`` read the layers
already stored there. Both kinds share the same DataFrame transformations.
"""

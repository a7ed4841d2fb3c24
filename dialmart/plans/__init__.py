"""Batch jobs, one package per subject area. Each job is a function taking `(spark, source_dir, **options)`."""

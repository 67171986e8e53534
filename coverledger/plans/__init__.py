"""Batch jobs: query plans that apply the operators to the benefits tables.

Every job is called as ``job(spark, data_dir, **options)`` and returns a DataFrame. Jobs that
write tables or reports accept ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each job's result is specified by the ``.sql`` file of the same name.
"""

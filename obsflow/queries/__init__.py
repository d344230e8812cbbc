"""Predefined queries over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A data folder holds the Parquet tables defined in ``obsflow.sources.tables.SCHEMAS``. Queries never write
to it: files, tables and checkpoints go to a new folder under ``spark.checkpoint.dir``. To set the output
location, call the jobs in ``obsflow.plans`` and ``obsflow.streaming`` directly.
"""

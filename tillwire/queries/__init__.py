"""Predefined queries: functions of ``(spark, data_dir)`` over a directory of the retail chain's Parquet tables.

Each query uses the settings in ``common`` and returns one DataFrame. A query that runs a job does so in a
fresh warehouse under the shared checkpoint directory and never modifies ``data_dir``.
"""

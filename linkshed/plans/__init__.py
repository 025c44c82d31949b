"""Queries and jobs that run on a folder of tables.

Each is a function that takes ``(spark, data_dir, ...)`` and returns a DataFrame. Queries only compute a result.
Jobs also write under ``output_dir``, which defaults to a new folder in the cluster's shared working storage. The
``.sql`` file of the same name, if there is one, is the reference definition of the result in plain SQL.
"""

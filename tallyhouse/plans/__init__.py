"""Batch jobs.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. It reads the input
tables from ``data_dir`` and passes them to a DataFrame transformation in the same module, which can
also be used on its own. Jobs that persist data also take a ``location``, which defaults to a new
directory under the session's checkpoint directory.

A ``.sql`` file named after a job holds its reference query in plain DuckDB SQL, and the tests
compare the two results.
"""

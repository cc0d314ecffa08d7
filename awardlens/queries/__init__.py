"""Job entry points, each taking a Spark session and a directory of register tables.

Jobs that persist results write to a new directory under ``spark.checkpoint.dir``. Each module has
a companion ``<module>_sql`` with equivalent DuckDB SQL that the tests use as a reference.
"""

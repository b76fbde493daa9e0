"""Batch jobs that read the shop's tables, apply operators and return a result.

Jobs that take a ``target`` also publish tables there as a single snapshot. Each module has a
``<module>_sql`` counterpart with equivalent DuckDB queries, used as a reference by the tests.
"""

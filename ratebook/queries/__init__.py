"""Predefined queries: functions that take a SparkSession and a folder of input tables and return a DataFrame.

Queries apply operators and plans to the input tables. Those that write tables use a temporary
warehouse. A `<NAME>_SQL` constant below a query is an independent reference implementation in DuckDB SQL,
which the tests compare the query's result against.
"""

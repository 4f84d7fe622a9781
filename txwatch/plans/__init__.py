"""Built-in queries: each takes a session and a directory of input tables and returns a DataFrame.

Queries that write tables use a new lake under the session's shared directory, then read the output
back and return it. Where a result can be expressed in SQL, an equivalent DuckDB statement serves as
the query's specification, and the tests compare the two.
"""

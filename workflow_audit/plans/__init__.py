"""Named queries: each takes a session and a landing folder and returns a DataFrame.

Queries never modify the configured store. A query that runs a job uses its own temporary store and returns the
job's output. The ``*_sql`` modules provide DuckDB SQL equivalents of the queries that need no YAML parser.
"""

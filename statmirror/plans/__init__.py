"""Named queries over a folder of tables.

Each query takes ``(spark, tables)`` and returns a DataFrame. Input tables are never modified: a
query that publishes output writes to ``out``, overwriting the previous result, or by default to
a new scratch folder. A ``*_sql`` module alongside each query module provides the equivalent
DuckDB SQL, used as a reference in tests.
"""

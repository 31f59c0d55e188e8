"""Query entry points, each taking a SparkSession and a database directory and returning a DataFrame.

Queries that store or publish results also take `output`, the directory to write to, which defaults to the session's
scratch space. Where a query can be expressed in plain SQL, the equivalent is in `sql/` under the query's name.
"""

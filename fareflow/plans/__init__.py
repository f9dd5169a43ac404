"""The analytics jobs, each a function of DataFrames returning a DataFrame.

Jobs never create a session, read a fixed path, print or collect: the
caller passes the input tables and acts on the result once. Where a job's
result can be stated in plain SQL, the module carries that statement as a
``*_SQL`` constant, written for DuckDB over views named after the tables; the
test suite runs both and compares.
"""

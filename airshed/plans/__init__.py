"""Named queries over a directory of input tables.

Every query takes a Spark session and the input directory, and returns a DataFrame. Queries that
write data use a new store in the session's scratch space. Each ``<area>_sql`` module holds
independent DuckDB SQL reference queries that the tests compare with the results of ``<area>``.
"""

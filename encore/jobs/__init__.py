"""Jobs over a data-set folder: each takes (spark, data_dir), reads the stored input
tables and returns its result as a DataFrame.  SQL for DuckDB stating the expected result sits beside
the jobs whose result it can state."""

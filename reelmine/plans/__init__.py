"""End-to-end jobs taking (spark, tables_dir): they read tables, write outputs and counts, and return the
result. The .sql files beside them state the results in DuckDB SQL for the tests."""

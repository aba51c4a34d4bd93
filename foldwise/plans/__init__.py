"""Jobs over the project's tables: each function takes (spark, tables_dir) and returns a DataFrame."""

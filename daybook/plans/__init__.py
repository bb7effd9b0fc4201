"""Jobs over a folder of input tables: each takes (spark, tables_dir) and returns a DataFrame."""

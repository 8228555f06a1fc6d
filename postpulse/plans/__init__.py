"""Jobs: each takes (spark, data_dir) and returns the DataFrame of one result."""

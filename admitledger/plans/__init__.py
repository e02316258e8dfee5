"""End-to-end jobs over the extract tables, each a function of (spark, data_dir)."""

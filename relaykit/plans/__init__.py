"""Jobs over a folder of exported tables: each takes ``(spark, data_dir)``
and returns its result as a DataFrame."""

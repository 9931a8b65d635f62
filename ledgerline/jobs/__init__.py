"""Runnable jobs: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the landed tables as ``{name}.parquet``. Jobs that need the loaded
warehouse or the cleaned analysis table materialise them once under the shared work folder
(keyed by input and code version) and read them back, so a dashboard session pays the load
once and every measure reads the materialised tables.
"""

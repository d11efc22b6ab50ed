"""The jobs: each a function of ``(spark, tables_dir)`` returning a DataFrame.

``tables_dir`` is a folder holding the shop's Parquet tables
(``shop_click_log``, ``form_entries``, ``click_uploads``, ``code_labels``).
Jobs that write tables put them in a fresh folder under the shared work
folder (``spark.checkpoint.dir``) and return what they wrote.

Where a job's result can be stated in plain SQL, the module also holds that
SQL as a constant ending in ``_SQL``; it runs on DuckDB over the same tables
(registered as views under their names) and serves as an independent check.
"""

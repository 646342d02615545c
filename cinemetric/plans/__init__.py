"""End-to-end jobs.

Each public function of the modules here takes ``(spark, data_dir)`` --
``data_dir`` being a folder with ``ratings.parquet``, ``movies.parquet`` and
``tags.parquet`` -- and returns the job's result as a lazy DataFrame. The
``*_job`` functions are the command-line forms: they take input and output
paths, write their tables and return a small report.
"""

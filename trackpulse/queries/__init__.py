"""Every job and report as a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` holds the raw tables and landed responses, and is read-only. These functions suit notebooks and
ad hoc analysis: each starts from the raw tables and computes what it needs. A query that writes tables
takes an ``output_dir``, which defaults to a scratch folder under ``spark.checkpoint.dir``. Scheduled work
should use ``trackpulse.jobs``, which materializes each layer once.
"""

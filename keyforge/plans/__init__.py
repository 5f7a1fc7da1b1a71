"""The jobs and reports.  Each public job is a function of ``(spark, base_dir)``
reading the input tables under ``base_dir`` and returning a lazy DataFrame."""

"""Jobs: each module holds DataFrame-level functions and ``*_job(spark, root)``
functions that read the named tables under ``root`` and return the answer."""

"""Table writers, incremental refreshes and the ``(spark, root)`` jobs."""

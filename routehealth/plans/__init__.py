"""Built-in reports: functions that take ``(spark, data_dir)`` and query Parquet tables.

Reports that run a job write to a scratch location, which lasts until the application ends.
To keep a job's tables, call it directly from ``routehealth.jobs`` or ``routehealth.streaming``.
"""

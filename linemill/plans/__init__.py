"""End-to-end jobs: functions of ``(spark, folder)`` over line tables, and
``*_job`` functions that read files and write the jobs' outputs."""

"""End-to-end jobs: read a folder of tables, run one analysis, return its
DataFrame.  Each job takes ``(spark, folder)``."""

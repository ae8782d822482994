"""Jobs: the operators bound to concrete tables.

Every job is a function ``job(spark, tables_dir, ...)`` that reads the named
tables from ``tables_dir`` (one ``<table>.parquet`` each), runs its pipeline
(a streaming query run to its end where the job is a stream) and returns the
result as a DataFrame.  Thresholds, window sizes, dates and topics are
keyword arguments with defaults.
"""

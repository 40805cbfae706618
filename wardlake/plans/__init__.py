"""Job definitions: functions that take `(spark, data_dir)` and return a DataFrame.

`data_dir` holds the input tables, either as `<name>.parquet` or as a lake written by the daily
update. Jobs that write output also take an `output_root`; if it is omitted they use scratch
space, which lasts for the lifetime of the application.
"""

"""End-to-end jobs over the fleet tables.

Each public job takes ``(spark, data_dir)``, where ``data_dir`` holds the
tables as ``<name>.parquet``, and returns a DataFrame.  Jobs that must persist
results write below the session's workspace (see ``fleetlens.session``) and
return the written table, read back, so the caller's plan starts from storage.
"""

"""Jobs: each reads the raw topic tables from a folder and returns its result.

Every function takes ``(spark, data_dir, **parameters)``; ``data_dir`` holds
one ``<topic>.parquet`` per raw topic.
"""

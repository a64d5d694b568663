"""Jobs over the catalog's tables, each a function of (spark, folder).

``folder`` holds the tables as ``<name>.parquet``. Jobs that write results put
them under the session's shared folder (``spark.checkpoint.dir``) and return
the written table read back.
"""

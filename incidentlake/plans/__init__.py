"""Ready-to-run jobs.

Each job takes ``(spark, root)``: a session and the folder holding the input
tables as ``<name>.parquet``.  It returns a DataFrame with the job's result.
Jobs that deliver files write them under a fresh run folder (see
``incidentlake.config``) and return the written result read back.
"""

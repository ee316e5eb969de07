"""Predefined runs of the jobs and reports, each a function of ``(spark, data_dir)``.

``data_dir`` holds a warehouse export, one ``<table>.parquet`` per table, and is never modified. A query
that writes uses a trial warehouse in the shared scratch directory, initialised from the export, and
returns what the job stored there. Every query is therefore a dry run of its job.

Where a result can be expressed in plain SQL, ``sql/<query>.sql`` is the reference that tests compare it with.
"""

"""Entry points: each job takes ``(spark, tables_dir)``, reads the stored tables
it needs from ``<tables_dir>/<name>.parquet``, runs, and returns a DataFrame.

Jobs that store results write them into the session's warehouse
(:func:`clinistar.session.warehouse_root`) and publish them in the catalog.
"""

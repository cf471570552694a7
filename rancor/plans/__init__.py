"""Jobs over a folder of comment tables.

Each job takes ``(spark, folder)``, reads ``<folder>/<table>.parquet`` and
returns one result DataFrame; jobs that write tables put them under the
session's checkpoint folder unless given explicit paths.
"""

"""Whole jobs: each reads the shop's tables from a folder and returns its result.

Every job takes ``(spark, root, **parameters)``; ``root`` is the folder that
holds one Parquet dataset per table (see ``tagloom.sources.tables``).
"""

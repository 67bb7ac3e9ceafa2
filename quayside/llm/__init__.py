"""Operators that prepare text corpora for language-model training.

Each module holds one operator and the job that applies it to a folder of
tables.  Jobs take ``(spark, tables_dir)`` and read ``documents.parquet`` (or
``pages.parquet``) there.
"""

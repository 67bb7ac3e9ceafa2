"""Whole loads and reports built from the operators, one function per job.

Each job function takes ``(spark, tables_dir)``: it reads the tables it needs
from that folder, runs its loads in a fresh work area under the shared root
(``spark.checkpoint.dir``), and returns a DataFrame of its result - usually the
target read back.
"""

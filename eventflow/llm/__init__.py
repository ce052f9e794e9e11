"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operation on DataFrames and, at its end, the job that applies it to a
folder of tables. Nothing outside this package imports it.
"""

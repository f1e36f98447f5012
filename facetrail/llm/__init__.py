"""Operators that turn a raw text corpus into training data.

Every module holds one operator with a general interface over DataFrames and
one job, a function of ``(spark, tables_folder)``, that applies it to a whole
table of the corpus.
"""

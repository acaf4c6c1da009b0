"""Corpus preparation for language-model training, as Spark jobs over a `documents` table.

Each module holds one operation: the operator with its general interface, and a job
``(spark, data_dir) -> DataFrame`` that applies it to the whole table.  Rows are never
dropped for their key, size or number of copies.
"""

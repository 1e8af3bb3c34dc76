"""Preparing text collections for language-model training, as Spark jobs.

Each module holds one operator with a general interface and one job of
(spark, folder) that applies it to a whole table of that folder.
"""

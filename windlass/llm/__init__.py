"""Preparing text corpora for training language models.

One module per operator; each has a general function on DataFrames and a job
``(spark, root) -> DataFrame`` that applies it to a whole table.
"""

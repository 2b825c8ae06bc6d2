"""Operators that prepare text corpora for language-model training.

Every operator is a function from DataFrames to DataFrames and has one job
function that takes ``(spark, data_dir)`` and applies it to a whole table.
"""

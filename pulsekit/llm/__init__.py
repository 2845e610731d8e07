"""Operators for preparing language-model training data, and the queries that apply them.

Every operator takes DataFrames and column names and returns a DataFrame.  Beside it
stands a function ``(spark, data_dir)`` that applies it to the tables of a data folder.
"""

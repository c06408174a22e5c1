"""Operators for preparing text corpora for language-model training.

Each module is one operator on a table of documents, pages or messages: it takes
DataFrames and returns a DataFrame.  Beside each operator stands a job of
`(spark, tables_folder)` that applies it to a stored table.
"""

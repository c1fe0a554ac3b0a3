"""Operators that turn a text corpus into training data for language models.

Each module holds one operator, a function from DataFrames to a DataFrame; ``jobs`` applies
them to the tables of a folder. Nothing outside this package imports it.

All operators share these rules. Columns are named by parameters, other columns of the
input are ignored unless an operator says that it keeps them, so their names cannot clash.
A null text counts as empty text. Repeated rows are rows like any other, and an empty table
gives an empty result.
"""

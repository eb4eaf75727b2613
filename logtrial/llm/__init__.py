"""Operators that prepare text for language-model training.

Each module holds one operator: functions from DataFrames to DataFrames that
take a table with an id and a text column.  ``queries`` applies them to the
tables of a data folder.
"""

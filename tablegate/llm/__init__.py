"""Operators that prepare text for training language models. Nothing else in the library depends on them.

Each operator takes DataFrames and returns a DataFrame. Most add columns to their input: they preserve all
rows, including duplicates, and all other columns, and overwrite any column with the same name as an output.
:mod:`tablegate.llm.jobs` applies them to a directory of tables.
"""

"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and returns a DataFrame; each module also holds the
job that applies its operator to the stored ``documents`` or ``pages`` table.
"""

"""Prepare a text corpus for language model training.

The operators take DataFrames, read only the columns listed in their docstrings, and return
DataFrames. :mod:`linkloom.llm.queries` binds them to a directory of tables. Nothing else in the
library depends on this subpackage.
"""

"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function from DataFrame to DataFrame.
:mod:`sluice.llm.tables` applies them to whole tables.  Nothing else in the
library imports this package.
"""

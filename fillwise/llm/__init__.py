"""Operators that prepare text collections for training language models.

Each module holds one operator with a general interface over a DataFrame;
:mod:`fillwise.llm.jobs` applies them to the tables of a data folder.
"""

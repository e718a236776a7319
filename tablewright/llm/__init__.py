"""Operators that turn raw web text into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Unless an operator says otherwise, it
returns one row per input row: the input's columns followed by its results. An input column that is named like a
result is replaced by that result; any other column passes through, whatever its name.
"""

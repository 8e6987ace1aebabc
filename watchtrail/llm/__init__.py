"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this subpackage.  Operators read only the
columns they name as parameters and return keys with their own results, so
other columns of the input, whatever their names, never matter.
"""

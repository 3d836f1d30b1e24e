"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface (a DataFrame in, a
DataFrame out) and the job that runs it over the `documents` table of a data
folder.  Nothing else in the library imports this subpackage.
"""

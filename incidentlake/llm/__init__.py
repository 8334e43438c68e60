"""Preparation of text corpora for training language models, as Spark jobs.

Nothing else in the library imports this package.  ``jobs`` holds one ready
job per operator; every other module holds an operator that works on any
DataFrame with the columns it names.
"""

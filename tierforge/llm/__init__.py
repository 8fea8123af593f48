"""Operators for preparing a document corpus as training data for language models.

Every operator takes a DataFrame with the columns ``doc_id`` (an integer) and ``text``.
"""

from pyspark import cloudpickle

import tierforge

# Pickle this package by value so executors need numpy and Arrow but not tierforge installed.
cloudpickle.register_pickle_by_value(tierforge)

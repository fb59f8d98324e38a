"""Prepare text for training language models: filter, deduplicate, score, tokenize and pack it.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They read
no other columns, so extra columns may have any name. Null text is treated as empty, and empty input
gives an empty result. Each operator documents how it handles null ids and duplicate rows.

Code that runs inside tasks is pickled by value, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

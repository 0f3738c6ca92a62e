"""Operators that turn a raw corpus into training data for language models.

Nothing else in the library imports this package. Its task code is pickled by value and shipped with each
job, so executors need numpy, pyarrow, tokenizers and xxhash installed, but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that prepare text for training language models.

Everything here takes DataFrames and returns DataFrames. Functions that run in
Python workers are shipped by value, so executors need numpy and pyarrow (and
``tokenizers`` and ``tiktoken`` for the token operators) but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

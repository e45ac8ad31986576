"""Operators that turn a raw corpus into training data for language models.

Nothing else in the library imports this package. Its executor-side code is pickled by value, so
executors need NumPy, pandas, PyArrow and, for packing, ``tokenizers``, but not the library itself.
"""

from pyspark import cloudpickle

import freightloom

cloudpickle.register_pickle_by_value(freightloom)

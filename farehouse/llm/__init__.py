"""Preprocessing of text, embeddings and conversations for language model training.

Operators take DataFrames with the documented columns and leave other columns unchanged. This
package is pickled by value and shipped with each task, so executors need only its dependencies.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

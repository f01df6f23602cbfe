"""Prepare text corpora for language-model training: filter, deduplicate, scan, count and pack.

Nothing else in the library depends on this package. Its task functions are pickled by value, so
executors need only the third-party packages installed, not tieout itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

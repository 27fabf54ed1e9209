"""Boosted trees: training from distributed histograms, and scoring stored ensembles as SQL.

The small amount of training code that runs in Python tasks is pickled by value, so this package
does not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Text corpus preprocessing for language model training.

Code that runs in Python workers is pickled by value and shipped with each task, so executors need
the third-party dependencies but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

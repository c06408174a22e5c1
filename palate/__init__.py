"""palate: review text analytics and content-based recommendation on Spark.

Functions run inside Spark tasks (Arrow batch functions, grouped pandas functions) are
pickled by value, so executors need not have this package installed.
"""

import sys

from pyspark import cloudpickle as _cloudpickle

_cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""The NumPy helpers that run inside tasks, on one Arrow batch or one group of bounded size.

They travel with the tasks that use them, so executors need NumPy and PyArrow but no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

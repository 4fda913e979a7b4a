"""The NumPy and Arrow helpers that run inside tasks, on one batch or one shard of bounded size.

They travel with the tasks that use them, so executors need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

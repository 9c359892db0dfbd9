"""Operators that prepare text corpora for training language models.

Functions that run inside tasks travel to the executors with the job, so the
package need not be installed there; numpy and pyarrow must be.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

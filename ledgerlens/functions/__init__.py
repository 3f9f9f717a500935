"""Column expressions and a few small array kernels that run on executors."""

import sys

from pyspark import cloudpickle

# Pickle the kernels by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

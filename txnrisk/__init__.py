"""Card-payment fraud analytics on PySpark: features, drift, entity graphs, models and review."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value so the package only needs to be installed on the driver, not the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

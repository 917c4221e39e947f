"""Clean, reshape, aggregate and model large tables on Apache Spark.

``functions`` builds column expressions, ``operators`` provides DataFrame transformations,
``sources`` reads and writes tables, ``ml`` fits models, ``streaming`` updates results incrementally
and ``plans`` contains the jobs built from these components.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task code by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

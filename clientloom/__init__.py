"""Customer-relationship analytics on Spark: scoring, deduplication, enrichment and data quality."""

import sys

from pyspark import cloudpickle

# Pickle Python helpers by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

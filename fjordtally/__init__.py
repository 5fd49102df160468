"""Ship energy and emission reports on Spark: consolidation, output variables and analysis."""

import sys

from pyspark import cloudpickle

# Pickle by value so executors can run the few Python tasks without installing this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

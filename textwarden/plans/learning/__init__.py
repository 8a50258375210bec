"""ML enrichment using models trained on documents and analyst labels."""

import sys

from pyspark import cloudpickle

# Pickle the code by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that turn raw text into training data for language models.

These modules build the Spark jobs. The ``tasks`` modules contain the vectorised code that some jobs
run on each batch of rows. Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

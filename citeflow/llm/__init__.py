"""Operators that prepare text for training language models. Nothing else in the library depends on them.

Unless documented otherwise, an operator returns every input row, including duplicates, with result columns added.
These overwrite input columns of the same name. Null text is treated as empty, and empty input gives empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

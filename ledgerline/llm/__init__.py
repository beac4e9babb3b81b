"""Operators that turn crawled text into training data.

Documents are rows with an id, a text, a language and a source.  Each module
holds one operator; ``queries.py`` applies them to whole input tables.
"""

import sys

from pyspark import cloudpickle

# Functions of this package that run in Python workers are shipped by value, so
# the workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

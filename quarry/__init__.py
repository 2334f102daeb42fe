"""quarry: Spark analytics for flight-delay ranking, web-log analytics and follow recommendations.

Every operator is a function from DataFrames to a DataFrame; the jobs in
``quarry.plans`` read a folder of tables and return the result of one query.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

__version__ = "0.1.0"

# Functions of this package used inside pandas UDFs are shipped to the Python
# workers by value, so executors need no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

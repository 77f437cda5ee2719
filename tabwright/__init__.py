"""tabwright: data preparation, profiling and modelling jobs on Spark DataFrames.

Every job reads Parquet tables, expresses its work with the DataFrame API
(or MLlib where a learner already exists) and returns a DataFrame.  Jobs
that publish tables write them under the session's shared checkpoint
folder, so results survive executor loss and later jobs can read them back.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Functions sent to Python workers (Arrow UDFs, grouped maps) are shipped
# with their code, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

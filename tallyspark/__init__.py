"""tallyspark: product analytics for a mobile bank, built on Spark.

Funnels, experiments, retention and lifetime value, behavioural segments and statement
tables as DataFrame jobs. See the README for the job catalogue.
"""

import sys

from pyspark import cloudpickle

# Python functions that run on executors (pandas batches, streaming state) are shipped
# with their code, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

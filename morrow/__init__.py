"""Profile, prepare and forecast per-person observation logs on Apache Spark.

A *log* has one row per reading: ``id``, ``time``, ``variable`` and ``value``. A *panel* has one
row per ``id`` and ``date`` and one column per variable. See the README for how to convert a log
to a panel and produce a next-day forecast for each person.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

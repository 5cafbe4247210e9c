"""Tillroll: sales reporting for web shops, on Spark.

Transforms raw order, customer and refund files into a clean order table, a daily summary and related
audits, reports and models. Jobs are defined in ``tillroll.plans`` and ``tillroll.streaming``.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the Python helpers used in tasks by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

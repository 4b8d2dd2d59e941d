"""seasoncast: entity x season feature engineering and next-season forecasting on Spark.

Raw season tables and event logs are cleaned into numeric season tables, rolled up
to one row per entity and season, joined into feature matrices labelled with the
following season's outcome, and used to fit, select and evaluate regression models.
Everything runs as DataFrame, Spark SQL and Spark ML work; only bounded statistics
and model parameters reach the driver.
"""

__version__ = "0.1.0"

import sys as _sys

try:
    # Functions shipped to executors inside Arrow/pandas UDFs travel by value, so the
    # executors need no installed copy of this package.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

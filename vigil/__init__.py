"""vigil: Spark jobs for camera-fleet safety labelling and federated model rounds.

Subpackages
-----------
sources    declared schemas, table readers, stream readers and table writers
functions  column expressions (geometry, time formats, message fields)
operators  DataFrame -> DataFrame building blocks (dedup, zone evaluation,
           rule labelling, nearest as-of join, fusion, alarms, rounds, ...)
plans      one function per named job, taking (spark, data_dir)
streaming  Structured Streaming forms of the continuous jobs
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python workers need not have it installed."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    register = getattr(cloudpickle, "register_pickle_by_value", None)
    if register is not None:
        register(sys.modules[__name__])


_ship_by_value()

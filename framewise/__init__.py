"""framewise: image, video-frame and model-prediction datasets on Spark.

The package is a set of DataFrame-to-DataFrame operators (``operators``), column
expressions (``functions``), table readers and writers (``sources``), named jobs
that read a folder of tables and return a result (``plans``), model catalog,
scoring and training (``models``) and Structured Streaming jobs (``streaming``).
All heavy work runs as Spark jobs; only model parameters and catalog rows are
ever brought to the Python driver.
"""

__version__ = "0.1.0"


def _ship_with_udfs() -> None:
    """Pickle this package's functions by value, so Python workers need no install of it."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_udfs()

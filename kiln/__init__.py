"""kiln: data preparation, model training and evaluation as Spark jobs.

The package is organised by role:

- ``kiln.sources``   readers with declared schemas, result writers, weight tables
- ``kiln.functions`` column expressions (hashing, token parsing, pixel arrays, losses)
- ``kiln.operators`` DataFrame operators (cleaning, profiling, features, splits,
  windows, metrics, classifiers, neural networks)
- ``kiln.plans``     end-to-end jobs over the stored tables, one function per job
- ``kiln.streaming`` incremental versions of the merge jobs on Structured Streaming
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    # Python functions that run in tasks (Arrow-batched scoring and training) are
    # serialised with their code, so executors need no installed copy of kiln.
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    import sys

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()

"""Spark-native analytics for a multi-account personal ledger and its question-answering assistant.

Every job is a function from DataFrames to DataFrames that works over all accounts and all texts
at once: searching and reporting on transactions, reconstructing balances, validating bulk imports,
applying ordered write requests in batch or as a stream, and turning text into features for an
intent classifier that answers questions.
"""

__version__ = "0.1.0"


def _ship_with_closures() -> None:
    """Serialize this package's functions by value inside Python UDFs.

    Executors then run the UDFs without the package installed on them; where it is installed
    (``--py-files`` or a wheel), by-value shipping only costs a few kilobytes per task.
    """
    import sys

    try:
        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except Exception:
        pass


_ship_with_closures()

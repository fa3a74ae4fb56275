"""panelkit: Spark DataFrame jobs for daily entity panels.

The library cleans, reshapes and joins static and daily sources keyed by an
entity code and a day, profiles them, engineers features (power transforms,
exponential smoothing, lags, calendar indicators), imputes missing values,
splits data by entity, fits regressors with Spark MLlib and reports error
diagnostics as tables. Every operator is a plain ``DataFrame -> DataFrame``
function that Catalyst can optimise; fitted operators keep small state.

Packages:

* ``panelkit.sources``   -- readers for the delivered tables and writers for sinks
* ``panelkit.functions`` -- column expressions (parsing, calendar, power transforms)
* ``panelkit.operators`` -- reusable DataFrame operators
* ``panelkit.plans``     -- end-to-end jobs, one function per named query
* ``panelkit.streaming`` -- Structured Streaming versions of the ingestion jobs
"""

__version__ = "0.1.0"


def _ship_functions_by_value() -> None:
    """Pickle this package's functions by value for Python workers.

    Pandas UDFs defined here then run on executors where the package is not
    installed, without shipping an archive to every node.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_functions_by_value()

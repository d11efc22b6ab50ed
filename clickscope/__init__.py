"""clickscope: click-log analytics for an online clothing shop, built on Spark.

The package turns raw click events into session features, profiles them,
prepares model inputs and trains, compares and applies classification,
spending-regression and segmentation models.  Every step is a DataFrame
transformation or an MLlib stage, so the same code runs on a laptop and on a
cluster.

Layout:

* ``sources``   -- reading the click log, uploaded CSV files, form entries and
  code dictionaries; writing tables and exports.
* ``functions`` -- column expressions (calendar fields, ratios, hashing).
* ``operators`` -- table-level operations: session metrics, profiles,
  correlations, evaluation metrics, cluster summaries, model preparation.
* ``models``    -- fitted models: regressors, classifiers, segmentation.
* ``plans``     -- the jobs a data team runs, each a function of
  ``(spark, tables_dir)`` returning a DataFrame.
* ``streaming`` -- incremental and Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Send this package's Python functions to executors by value.

    Pandas UDFs defined here then run on executors that do not have the
    package installed (a plain ``spark-submit`` with the code on the driver).
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()

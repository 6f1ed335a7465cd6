"""Built-in jobs. Each takes a SparkSession and a directory of the shop's tables, and returns a DataFrame.

The job descriptions use four terms for row quality:

* *complete*: no field is null or NaN;
* *valid*: complete, passes its table's rules, and has valid parents in the same load;
* *storable*: complete, passes its table's rules, and fits the target's length and numeric limits;
* *loadable*: storable, and its parents exist in the target.

The *latest* version of a row has the most recent ``changed_at``, with ties broken by the highest ``batch_id``.

The ``*_sql`` modules compute the same results in DuckDB SQL, as an independent reference for the tests.
"""

"""basketlab: shopping-basket analytics and reorder prediction on Spark.

From tables of orders, order lines and products the library reports when
people shop and what they buy, audits the data's consistency, builds a
labelled (user, product) feature table from purchase history, and trains,
compares, tunes and evaluates classifiers that predict which previously
bought products a customer will buy again.

Everything runs as Spark DataFrame plans: joins, grouped aggregates,
windows and MLlib estimators. Modules:

- ``sources``: declared table schemas, readers and writers.
- ``functions``: column expressions (weekday names, canonical eval sets).
- ``operators``: DataFrame -> DataFrame building blocks.
- ``plans``: end-to-end jobs that read a data folder and return a result.
- ``streaming``: incremental and streaming variants of the jobs.
"""

__version__ = "0.1.0"

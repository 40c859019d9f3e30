"""paysift: fraud analytics for mobile-money transactions on Spark.

The package turns landed transaction lines into a typed, de-duplicated silver
table, derives per-transaction fraud features, profiles the data, trains and
evaluates a class-weighted fraud classifier, and publishes a per-account risk
table with data tests.  Every operator is a ``DataFrame -> DataFrame``
function built from Spark's own expressions, windows and MLlib, so the work is
planned by Catalyst and spread over the cluster.
"""

__version__ = "0.1.0"

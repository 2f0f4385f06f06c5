"""snapline: Spark-native analytics for periodic holdings snapshots.

Weekly snapshots of a portfolio arrive as CSV responses from a feed endpoint
or as files dropped in a landing folder.  snapline turns them into a typed,
deduplicated wide history (one row per feed and as-of date), publishes it in
wide and long form, validates it, and derives the report series (weekly
change, change since an anchor, composition levels and shares, totals).

Every operator is a ``DataFrame -> DataFrame`` function over any number of
feeds at once; jobs in :mod:`snapline.plans` wire them to tables and sinks.
"""

__version__ = "0.1.0"

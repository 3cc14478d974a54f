"""starmart: retail sales analytics on Apache Spark.

The package loads a dirty sales export and a product file into a validated
star schema (markets, customers, brands, products, sellers, invoices, sale
lines), publishes each load atomically, and answers business questions about
margins, inventory value, market share, customer segments, daily trends and
seller rankings.  It also applies batch changes (sales against stock, guarded
product deletes with an audit log, repricing) and runs the order, stock and
staff reports of the training exercises.

Everything is expressed with the DataFrame API so that Catalyst prunes
columns, pushes filters into the Parquet scan and plans the shuffles.

Layout:

* ``functions``  column expressions: safe casts, exact rounding, currency text, tiers
* ``sources``    readers and the versioned warehouse the loads publish to
* ``operators``  cleaning, key generation, the star load, integrity checks, changes
* ``plans``      reports and views over a published star, and the exercise reports
* ``streaming``  Structured Streaming versions of the line load and the daily profit
* ``jobs``       ready-to-run jobs taking a session and a folder of Parquet tables
"""

__version__ = "0.1.0"

"""starloom: a Spark-native dimensional warehouse for a DVD-rental chain.

The package turns a raw landing layer (append-only images of source rows,
stamped with the time a nightly sync landed them) into a star schema --
calendar, versioned dimensions, a rental fact and daily marts -- and runs the
operational, analytical and data-quality reports on top of it.  A second,
smaller model covers a restaurant's ordering, billing and stock.

Every operator is a plain function from DataFrames to a DataFrame, built from
Spark's DataFrame API so that Catalyst and adaptive execution choose the
physical plan.  Sub-packages:

* ``sources``   -- reading and landing raw extracts, watermarks, JDBC and CSV.
* ``functions`` -- small column helpers (date keys, ratios, null-safe tests).
* ``operators`` -- table-generic building blocks: newest image per key,
  distributed dense positions, slowly changing dimensions, upserts, schema
  evolution, ranking.
* ``plans``     -- the warehouse itself: calendar, dimensions, facts, marts,
  reports, views, quality checks, restaurant jobs and whole-load jobs.
* ``streaming`` -- the dimension and fact loads run as restartable streams.
"""

__version__ = "0.1.0"

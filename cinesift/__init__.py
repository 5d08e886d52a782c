"""cinesift: Spark jobs that prepare film and TV data for analysis and recommender training.

The library is a set of ``DataFrame -> DataFrame`` functions grouped by concern:

* ``sources``    reading raw dumps, snapshots and file digests;
* ``functions``  column expressions (JSON, dates, recodes, batch arithmetic);
* ``operators``  relational building blocks (catalog cuts, graph pruning, store upkeep, profiles,
                 sketches, remote lookups, rating models);
* ``plans``      the composite jobs (catalog, dense ratings, response normalization, frontier
                 planning, incremental enrichment, full refresh);
* ``streaming``  Structured Streaming versions of the incremental jobs;
* ``jobs``       one function per named query, taking ``(spark, folder)``.
"""

__version__ = "0.1.0"

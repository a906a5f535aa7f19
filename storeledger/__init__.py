"""storeledger: consolidate a retailer's scattered sales sources into one typed star
schema on Spark, check its keys, and answer business questions over it.

Layers:

* ``functions`` - value rules as ``Column -> Column`` expressions (dates, phones,
  weights, prices, card numbers, identifiers).
* ``operators`` - table rules as ``DataFrame -> DataFrame`` steps (junk-row
  filters, sparse-column profiling, key checks, ordered gaps, sketches, graphs).
* ``sources`` - readers for the places the raw data lives (database tables, CSV,
  JSON documents, a paged web API, document page tables) and the table sink.
* ``plans`` - the loaders of the six star tables, the star build, and the reports.
* ``streaming`` - incremental versions of the fact load and of live reports.
* ``jobs`` - one entry point per job, taking ``(spark, base_dir)``.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]

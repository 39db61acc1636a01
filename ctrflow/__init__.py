"""ctrflow: click-through-rate analytics on Spark.

The package turns a raw ad-impression log into user identities, frequency
counts and click histories, selects traffic segments, encodes impressions as
hashed sparse features (optionally with per-user publisher bags), trains
factorization machines, blends their predictions and evaluates them by log
loss.  Every step is a DataFrame transformation planned by Catalyst; nothing
row-sized is collected to the driver.

Layout:

* ``ctrflow.functions`` -- Column -> Column expressions (identity, tokens,
  hashing, hours, scores).
* ``ctrflow.operators`` -- DataFrame -> DataFrame operators (counts, history,
  filters, bags, evaluation).
* ``ctrflow.sources`` -- scans of tables and text-line tables, and sinks.
* ``ctrflow.plans`` -- multi-step plans: enrichment, encoding, models and the
  end-to-end pipelines.
* ``ctrflow.streaming`` -- the incremental (Structured Streaming) versions of
  the counts and click histories.
* ``ctrflow.jobs`` -- one function per named job, taking a SparkSession and the
  folder that holds the input tables.
"""

__version__ = "0.1.0"

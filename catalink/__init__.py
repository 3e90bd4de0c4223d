"""catalink: link tabular observations to a catalog and analyse the result on Spark.

The library is a set of functions from DataFrames to DataFrames:

* ``catalink.sources``    typed table reads, CSV and keyed-JSON round trips, JSON records,
  atomic directory commits and versioned table publishing.
* ``catalink.functions``  Column expressions (Unicode trimming, decimal parsing, tokens).
* ``catalink.operators``  cleaning, quality checks, rule-based linking, search, caching,
  roll-ups, statistics, lookups, catalog maintenance and graph lineage.
* ``catalink.plans``      end-to-end jobs that compose the operators over a folder of tables.
* ``catalink.streaming``  Structured Streaming versions of the arrival-driven jobs.
"""

__version__ = "0.1.0"

"""linewise: batch and streaming line-processing jobs on Spark DataFrames.

The library reads lines of delimited record files and free text, splits them
the way Java's ``String.split`` does, filters and keys records, counts, sums
and averages per key or globally, branches and merges datasets, runs user
defined row functions and mergeable aggregates, and writes results as sharded
or single-file text.  Every operator is a plain function over DataFrames, so
Catalyst plans the work and Spark runs it on any number of executors.

Packages:

* ``linewise.functions`` - column expressions (splitting, trimming, rendering).
* ``linewise.sources``   - readers and writers (tables, text folders, text sinks).
* ``linewise.operators`` - DataFrame -> DataFrame building blocks.
* ``linewise.plans``     - end-to-end batch jobs over the input tables.
* ``linewise.streaming`` - restartable Structured Streaming versions of the jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

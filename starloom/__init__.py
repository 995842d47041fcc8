"""starloom: incremental star-schema warehouse loading on Apache Spark.

The package loads a retail-distribution warehouse (five dimensions and two
facts) from operational tables, insert-only and safe to rerun, and ships the
reports a data team runs over the same tables.

Layout:

* ``functions``  -- column expressions (text keys, names, date keys, statuses).
* ``sources``    -- declared schemas, readers and writers (Parquet, JDBC,
  warehouse folders, partitioned exports).
* ``operators``  -- reusable DataFrame operators: new-row deltas, surrogate
  keys, key lookups and repairs, skew-aware joins, running sums, connected
  groups.
* ``plans``      -- the table loads, the refresh job and the reports.
* ``streaming``  -- Structured Streaming versions of the fact loads and a
  running collections total.
"""

__version__ = "0.1.0"

"""microlake: turn raw public microdata into queryable data-lake tables on Spark.

The library is a set of DataFrame functions and jobs:

* ``sources``   read delimited text in several dialects, landed raw lines,
  staged Parquet and ZIP archive listings;
* ``functions`` column expressions: code recodes, decimal-comma numbers,
  JSON amount maps, name tidying, two-decimal formatting;
* ``operators`` table-level building blocks: latest version per key,
  global running shares, profiles and summary statistics;
* ``sinks``     Parquet replacement with overlap checks, catalog
  registration, versioned snapshot tables for merges;
* ``plans``     end-to-end jobs and the analytic queries over the lake;
* ``streaming`` Structured Streaming versions of the order and student jobs.

Every function takes the caller's ``SparkSession`` or ``DataFrame`` and leaves
the session configuration alone.
"""

__version__ = "0.1.0"

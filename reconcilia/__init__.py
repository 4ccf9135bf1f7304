"""reconcilia: date-period validation, reconciliation and order assembly on Spark.

The library is organised as

* ``functions``  - Column expressions (lenient parsing, keys, URLs, JSON);
* ``operators``  - reusable DataFrame operators (interval sweeps, dedup, lookups);
* ``sources``    - readers (tables, drop-folder listings, workbooks);
* ``sinks``      - writers (snapshots, JDBC replace);
* ``plans``      - the business pipelines built from the operators;
* ``streaming``  - Structured Streaming versions of the pipelines;
* ``jobs``       - entry points taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"

"""ledgerflow: bank-statement ledgers, budget categories, model scoring and drift on Apache Spark.

The package is a set of DataFrame-in, DataFrame-out functions:

- ``sources``   reading tables, statement files, review sheets; writing partitions and snapshots
- ``functions`` column expressions shared by many jobs (stable ids, code maps, tokens, softmax)
- ``operators`` ledgers, labelling, reports, profiles, features, text, evaluation and drift
- ``plans``     named end-to-end jobs taking ``(spark, tables_dir)``
- ``streaming`` Structured Streaming jobs over landing folders and message topics
"""

__version__ = "0.1.0"

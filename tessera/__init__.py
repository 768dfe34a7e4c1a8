"""tessera: document search, analytics and stream jobs expressed as Spark DataFrame plans.

Sub-packages:

* ``functions``  - Column expressions (predicates, dates, text analysis, JSON, ratios).
* ``operators``  - DataFrame -> DataFrame operators (aggregations, ranking reports,
  relations, search, mutations, schema conformance, model data work).
* ``sources``    - readers and writers (CSV, NDJSON bulk files, JSON logs, topics).
* ``streaming``  - Structured Streaming jobs built on the batch operators.
* ``plans``      - named jobs over the catalog tables, each a function of
  ``(spark, tables_dir)`` returning a DataFrame.
"""

__version__ = "0.1.0"

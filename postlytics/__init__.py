"""postlytics: social-post ingestion, cleaning and reporting on Apache Spark.

The package turns the raw post, location and user feeds of a social-post
service into typed tables and answers reporting questions over them. All work
is declared with the DataFrame, SQL and Structured Streaming APIs so that
Catalyst plans it and the cluster runs it.

Layout:

- ``functions``: column expressions (parsing, UTC calendar fields, labels).
- ``sources``: reading tables, landed JSON, message streams and databases.
- ``operators``: cleaning, bag joins, group tops, exact quantiles,
  message envelopes.
- ``plans``: the reports and audits, each a function of DataFrames.
- ``streaming``: continuous landing, decoding, aggregation and merging.
- ``jobs``: each report as a function of ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"

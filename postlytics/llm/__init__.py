"""Preparing text for language-model training: tokens, duplicates, leaks, filters, archives.

Every operator takes DataFrames and column names and leaves the work to Spark's
partitions and shuffles; ``postlytics.llm.jobs`` applies each of them to a
folder of tables. Nothing outside this subpackage imports it.
"""

"""Spark jobs for a coffee-marketplace catalog and a penguin field survey.

The package cleans raw catalog export lines, normalizes them into a star schema
with gap-free surrogate keys, checks key and null rules, answers listing, detail
and summary queries, and recommends coffees by shared tasting notes, region and
country. Every job is a function over Spark DataFrames built from native
expressions, so it runs unchanged from a laptop to a cluster.

Subpackages:

* ``sources``   - readers and writers (Parquet, CSV exports, published tables)
* ``functions`` - column expressions (trimming, altitude parsing, the note tokenizer, scores)
* ``operators`` - reusable table operators (gap-free numbering, per-group top-k,
  dimension/fact/bridge builders, rule checks, column selectors)
* ``plans``     - the catalog, recommendation, summary and survey jobs
* ``streaming`` - incremental versions of cleaning, facet counts and query answering
"""

"""filmlake: a movie-catalog feed pipeline built from Spark DataFrame expressions.

The package reads tab-separated movie records from a message bus, export files
or a text stream, validates them and quarantines bad rows, unnests the genre and
company lists, loads fact, dimension and link tables insert-only, and reports
on the stored catalog. Batch and streaming jobs share the same column
expressions and DataFrame operators.

Layout:

* ``functions``  column expressions (field access, validation checks, list literals, tokens)
* ``operators``  DataFrame-to-DataFrame operators (validation, unnesting, loads, reports)
* ``sources``    readers for bus records, export files and text lines; the table catalog
* ``streaming``  Structured Streaming jobs (feed ingest, per-batch and windowed counts)
* ``plans``      complete jobs that take ``(spark, data_dir)`` and return a DataFrame
"""

__version__ = "0.1.0"

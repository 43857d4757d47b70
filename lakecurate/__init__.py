"""Curation and analytics jobs for a utility data lake, written as Spark DataFrame plans.

The package reads raw meter exports, transaction exports and cluster metric samples, turns them
into typed and labelled tables, and computes the reports built on top of them. Every operator is
a ``DataFrame -> DataFrame`` function so that Catalyst sees one declarative plan; input and output
locations are always passed in by the caller.

Layout:

* ``sources``   -- readers and writers: delimited text, Parquet datasets, catalog tables.
* ``functions`` -- column expressions: parsers, code-table decoders, key normalizers.
* ``operators`` -- table transformations for meter readings, purchases and cluster metrics.
* ``plans``     -- end-to-end jobs that read the lake tables and return or write results.
* ``streaming`` -- Structured Streaming versions of the jobs that must keep up with landing files.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"

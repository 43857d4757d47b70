"""Structured Streaming jobs that keep curated data and reports current as files land.

Each job reads landed files with a file stream source, keeps its progress and state in a
checkpoint folder, and writes through an exactly-once sink: the Parquet file sink, or a
``foreachBatch`` writer that overwrites its own batch's slice of a changelog table, so a batch
replayed after a failure replaces what it wrote before instead of adding to it.
"""

"""End-to-end jobs over the lake's tables.

Each public function here takes a session and the folder holding the stored tables (one
``<name>.parquet`` per table) and returns a DataFrame; the jobs that write datasets take their
output locations from the caller or from the session's checkpoint folder.
"""

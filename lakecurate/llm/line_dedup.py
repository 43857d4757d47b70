"""Line dedup: passages of three or more lines that occurred before are removed.

Every three consecutive lines of a document are one window. A window is judged by its lines alone,
and its first occurrence (smallest document id, then smallest line) stays. Lines covered by any
later occurrence are removed; overlapping windows merge, so a long repeated passage goes as one.

Lines end at a line feed. Documents of fewer than three lines have no window and stay as they are.
A NULL text stays NULL, and a NULL id counts as the smallest. Rows that share an id are taken as
one document: they lose the same line numbers. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.llm.repeats import mark_possible_repeats, repeat_filter
from lakecurate.llm.text import documents
from lakecurate.session import materialize

REPEATED_LINES_SQL = """
WITH lines AS (
  SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents WHERE text IS NOT NULL),
windows AS (
  SELECT doc_id, unnest(range(len(lines) - 2)) AS line,
         unnest(list_transform(range(len(lines) - 2), lambda i: lines[i + 1:i + 3])) AS passage
  FROM lines WHERE len(lines) >= 3),
later AS (
  SELECT doc_id, line FROM windows
  QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, line) > 1),
removed AS (
  SELECT doc_id, count(DISTINCT line + extra) AS n_removed, list(DISTINCT line + extra) AS gone
  FROM later, range(3) AS r(extra) GROUP BY doc_id)
SELECT d.doc_id, coalesce(len(lines), 0) AS n_lines, coalesce(n_removed, 0) AS n_removed,
       array_to_string(list_filter(lines, lambda x, i: NOT list_contains(coalesce(gone, []), i - 1)),
                       chr(10)) AS text
FROM (SELECT doc_id FROM documents) d LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id)
"""


def _line_windows(docs: DataFrame, id: str, text: str) -> DataFrame:
    """(doc_id, line, key, check) per window; key and check are hashes of its three lines."""
    split = docs.select(F.col(id).alias("doc_id"), F.split(text, "\n").alias("lines")).where(
        "size(lines) >= 3")
    return split.select("doc_id", F.inline(F.expr("""
        transform(sequence(0, size(lines) - 3), i -> struct(
            i AS line, xxhash64(lines[i], lines[i + 1], lines[i + 2]) AS key,
            hash(lines[i], lines[i + 1], lines[i + 2]) AS check))""")))


def _removal_flags(later: DataFrame) -> DataFrame:
    """(doc_id, gone): per document, a boolean per line up to the last removed one."""
    starts = later.groupBy("doc_id").agg(F.array_sort(F.collect_set("line")).alias("hit"))
    merged = starts.select(
        "doc_id", F.expr("filter(hit, (p, i) -> i = 0 OR p - hit[i - 1] > 3)").alias("first"),
        F.expr("filter(hit, (p, i) -> i = size(hit) - 1 OR hit[i + 1] - p > 3)").alias("last"))
    return merged.select("doc_id", F.expr("""
        flatten(transform(first, (p, i) -> concat(
            array_repeat(false, p - if(i = 0, 0, last[i - 1] + 3)),
            array_repeat(true, last[i] + 3 - p))))""").alias("gone"))


def drop_repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(row, n_lines, n_removed): every row of ``docs`` as a struct with its text cleaned."""
    windows = _line_windows(docs, id, text)
    marked = mark_possible_repeats(windows, "key", repeat_filter(windows, "key", bits=1), "again",
                                   bits=1)
    again = marked.where("again").withColumn("place", F.struct("doc_id", "line"))
    firsts = materialize(again.groupBy("key", "check").agg(
        F.min("place").alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1"),
        "first-passages")
    later = again.join(firsts, ["key", "check"]).where("place > first")
    gone = _removal_flags(later).withColumnRenamed("doc_id", "gone_id")
    rows = docs.select(F.struct("*").alias("row"), F.col(id).alias("id"),
                       F.col(text).alias("text"))
    rows = rows.join(gone, F.expr("id <=> gone_id"), "left")
    kept = F.expr(r"""if(gone IS NULL, text, array_join(
        filter(split(text, '\n'), (x, i) -> NOT coalesce(get(gone, i), false)), '\n'))""")
    return rows.select(
        F.col("row").withField(f"`{text}`", kept).alias("row"),
        F.expr(r"coalesce(size(split(text, '\n')), 0)").cast("long").alias("n_lines"),
        F.expr("coalesce(size(filter(gone, g -> g)), 0)").cast("long").alias("n_removed"))


def document_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored document without its repeated passages: doc_id, n_lines, n_removed, text."""
    cleaned = drop_repeated_lines(documents(spark, tables).select("doc_id", "text"))
    return cleaned.select("row.doc_id", "n_lines", "n_removed", "row.text")

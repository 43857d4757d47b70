"""Code-table decoding.

The channel and quality code tables are small dimension tables (eleven and two rows). When a code
table is within ``MAX_INLINE_CODES`` rows it is turned into a literal map, so decoding is a hash
lookup inside the generated code of the scan stage: no join, no Python, and predicates on the
decoded label can be rewritten onto the raw column and pushed into the scan. A larger table is
joined instead (a shuffle join, never an unchecked broadcast).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest code table that is inlined as a literal map; beyond it decoding uses a join.
MAX_INLINE_CODES = 5000

# Default label for quality codes that are not listed.
UNKNOWN_QUALITY = "Unknown"


@dataclass(frozen=True)
class CodeTable:
    """A code -> label table, inlined when small enough."""

    table: DataFrame
    mapping: dict[str, str] | None

    @classmethod
    def from_frame(cls, table: DataFrame, code: str = "code", label: str = "label",
                   max_inline: int = MAX_INLINE_CODES) -> "CodeTable":
        # A code that is listed twice has the label that comes first in text order.
        pairs = table.groupBy(F.col(code).alias("code")).agg(F.min(label).alias("label"))
        rows = pairs.limit(max_inline + 1).collect()
        if len(rows) > max_inline:
            return cls(pairs, None)
        mapping = {r["code"]: r["label"] for r in rows if r["code"] is not None}
        return cls(pairs, mapping)

    @property
    def inline(self) -> bool:
        return self.mapping is not None

    def labels(self) -> list[str]:
        """Distinct labels in first-seen code order (the order of the table as read)."""
        if self.mapping is None:
            return [r["label"] for r in self.table.select("label").distinct().collect()]
        return list(dict.fromkeys(self.mapping.values()))

    def literal_map(self) -> Column:
        assert self.mapping is not None
        return F.create_map(*chain.from_iterable(
            (F.lit(k), F.lit(v)) for k, v in self.mapping.items()))

    def lookup(self, code: Column) -> Column:
        """The label of ``code`` or NULL; only for an inlined table."""
        if not self.mapping:
            return F.lit(None).cast("string")
        return F.try_element_at(self.literal_map(), code)

    def raw_values_decoding_to(self, labels: list[str]) -> list[str]:
        """Raw values whose decoded label (pass-through for unknown codes) is in ``labels``.

        A listed code passes when its label is wanted; any other raw value passes only when it
        already equals a wanted label and is not itself a code.
        """
        assert self.mapping is not None
        wanted = set(labels)
        from_codes = [c for c, lab in self.mapping.items() if lab in wanted]
        verbatim = [lab for lab in labels if lab not in self.mapping]
        return list(dict.fromkeys(from_codes + verbatim))


def decode(df: DataFrame, source: str, target: str, codes: CodeTable,
           default: Column | None = None) -> DataFrame:
    """Add ``target``: the label of ``source`` in ``codes``, else ``default`` (the source itself
    when ``default`` is None). NULL sources are never matched."""
    fallback = F.col(source) if default is None else default
    if codes.inline:
        return df.withColumn(target, F.coalesce(codes.lookup(F.col(source)), fallback))
    joined_label = f"__{target}_label"
    right = codes.table.select(
        F.col("code").alias(f"__{target}_code"), F.col("label").alias(joined_label))
    out = df.join(right, F.col(source) == F.col(f"__{target}_code"), "left")
    return out.withColumn(target, F.coalesce(F.col(joined_label), fallback)).drop(
        f"__{target}_code", joined_label)

"""Bounded samples of labelled texts for fitting the text models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELLS = 1 << 30


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model may learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def unused(rows: DataFrame, name: str) -> str:
    """A column name like `name` that the table doesn't have."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def spread_sample(rows: DataFrame, label: str, per_class: int, key: str = "doc_id") -> DataFrame:
    """About `per_class` rows of each label, picked by a hash of the key; all rows of a rarer label.

    The number of rows stays near per_class times the number of labels at any size of the input.
    Rows with a NULL label or key are left out.
    """
    rows = rows.where(F.col(label).isNotNull() & F.col(key).isNotNull())
    shares = {r[0]: min(1.0, per_class / r[1]) for r in rows.groupBy(label).count().collect()}
    cell = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(CELLS))
    chosen = F.lit(False)
    for value, share in sorted(shares.items(), key=lambda x: str(x[0])):
        chosen = chosen | ((F.col(label) == F.lit(value)) & (cell < int(share * CELLS)))
    return rows.where(chosen)


def window_of(text: Column, key: Column, width: int) -> Column:
    """A stretch of at most `width` characters from a place in the text that a hash of the key picks."""
    room = F.greatest(F.char_length(text) - width, F.lit(0)) + 1
    return F.substring(text, F.pmod(F.xxhash64(key), room.cast("long")).cast("int") + 1, F.lit(width))


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int, width: int
) -> list[tuple[str, int]]:
    """(text, label) of a bounded sample of the documents that `labels` marks, in a fixed order."""
    chosen = spread_sample(labels.select("doc_id", label), label, per_class)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # bounded by per_class
    rows = rows.select("doc_id", window_of(F.coalesce("text", F.lit("")), F.col("doc_id"), width).alias("text"), label)
    return [(r.text, r[label]) for r in sorted(rows.collect(), key=lambda r: (r.doc_id, r.text))]

"""Document fingerprints from the collection's own word statistics (I-Match).

Only terms inside a band of inverse document frequency count: neither the words everybody uses nor
those hardly anyone else has. Each text's distinct terms are sorted, and many random subsets of the
lexicon each hash the terms that fall into them, so that an edit changes only some of the hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.text_arrays import WORDY, find_words, mix, pieces, word_hashes

#: Texts are first counted in so many cells, each for the terms whose hash falls there.
CELL_BITS = 18
#: Random subsets of each density; a density k takes one term in 2**k.
SUBSETS = 16
DENSITIES = (0, 2, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13)
#: Terms found in a smaller or larger share of the documents are left out.
BAND = (0.0005, 0.2)
#: Documents in a range of neighbouring ids.
RANGE_ROWS = 2048


def distinct_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and hashes of each text's distinct terms, sorted by both."""
    inside = WORDY[data]
    starts, ends, first = find_words(data, offsets, inside)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    terms = word_hashes(data, starts, ends, inside)
    order = np.lexsort((terms, owner))
    owner, terms = owner[order], terms[order]
    new = np.ones(len(terms), bool)
    new[1:] = (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], terms[new]


def cells(terms: np.ndarray) -> np.ndarray:
    return (terms >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def count_cells(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each cell has a term, and the number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, texts = np.zeros(1 << CELL_BITS, np.int64), 0
        for batch in batches:
            texts += len(batch)
            for data, offsets in pieces(pc.utf8_lower(batch.column(0))):
                owner, terms = distinct_terms(data, offsets)
                pairs = np.unique(owner << CELL_BITS | cells(terms))
                seen += np.bincount(pairs & ((1 << CELL_BITS) - 1), minlength=1 << CELL_BITS)
        filled = np.flatnonzero(seen)
        filled, seen = np.append(filled, -1), np.append(seen[filled], texts)
        yield pa.RecordBatch.from_arrays([pa.array(filled.astype(np.int32)), pa.array(seen)], ["cell", "texts"])

    counts = docs.select("text").mapInArrow(count, "cell int, texts long")
    table = counts.groupBy("cell").agg(F.sum("texts").alias("texts")).toArrow()  # at most one row per cell
    cell, texts = (np.asarray(table.column(k)) for k in (0, 1))
    seen = np.zeros(1 << CELL_BITS, np.int64)
    seen[cell[cell >= 0]] = texts[cell >= 0]
    return seen, int(texts[cell < 0].sum())


def learn_lexicon(docs: DataFrame, band: tuple[float, float] = BAND) -> np.ndarray:
    """Sorted hashes of the terms that lie in the band, counted over all texts of `docs`.

    A term is in no more texts than its cell, so only terms of cells that reach the lower end are
    counted one by one. The lexicon has at most the mean number of terms of a text, divided by the
    lower end. In small collections a term may stand in up to five texts and still lie below the upper end.
    """
    seen, total = count_cells(docs)
    fewest, common = band[0] * total, max(band[1] * total, 5)
    possible = seen >= max(fewest, 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, offsets in pieces(pc.utf8_lower(batch.column(0))):
                terms = distinct_terms(data, offsets)[1]
                terms, texts = np.unique(terms[possible[cells(terms)]], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(texts)], ["term", "texts"])

    counts = docs.select("text").mapInArrow(count, "term long, texts long").groupBy("term").agg(F.sum("texts").alias("texts"))
    kept = counts.where(F.col("texts").between(float(fewest), float(common))).select("term").toArrow()
    return np.sort(np.asarray(kept.column(0)).astype(np.int64).view(np.uint64))


def in_lexicon(terms: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    if not len(lexicon):
        return np.zeros(len(terms), bool)
    return lexicon[np.minimum(np.searchsorted(lexicon, terms), len(lexicon) - 1)] == terms


def fingerprint_matrix(texts: pa.Array, lexicon: np.ndarray) -> np.ndarray:
    """One row per text, one byte per random subset of the lexicon; 0 where no term falls into it."""
    out = [np.zeros((0, len(DENSITIES) * SUBSETS), np.uint8)]
    for data, offsets in pieces(pc.utf8_lower(texts)):
        owner, terms = distinct_terms(data, offsets)
        held = in_lexicon(terms, lexicon)
        owner, terms = owner[held], terms[held]
        found = np.zeros((len(offsets) - 1, len(DENSITIES), SUBSETS), np.uint8)
        filled, first = np.unique(owner, return_index=True)
        for k in range(SUBSETS if len(terms) else 0):
            drawn, free = terms, -1
            for d, bits in enumerate(DENSITIES):
                if free < bits:
                    salt = (k << 8 | d) * 0x632BE59BD9B4E019 & (1 << 64) - 1
                    drawn, free = mix(terms ^ np.uint64(salt)), 64
                chosen = (drawn & np.uint64((1 << bits) - 1)) == 0
                drawn, free = drawn >> np.uint64(bits), free - bits
                sums = np.add.reduceat(np.where(chosen, terms, np.uint64(0)), first)
                found[filled, d, k] = np.where(np.logical_or.reduceat(chosen, first), mix(sums) % np.uint64(255) + np.uint64(1), 0)
        for k in np.flatnonzero(~np.isin(np.arange(len(offsets) - 1), filled)):
            whole = hashlib.sha256(data[offsets[k] : offsets[k + 1]].tobytes()).digest()
            found[k] = np.resize(np.frombuffer(whole, np.uint8) | 1, found[k].shape)
        out.append(found.reshape(len(found), -1))
    return np.concatenate(out)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal hashes, row by row: about the share of terms that two texts have in common.

    Densities at which nearly every subset holds a term say little about longer texts and are left
    out, unless no other is left.
    """
    a, b = (x.reshape(-1, len(DENSITIES), SUBSETS) for x in (a, b))
    either = (a | b) > 0
    telling = either & (either.mean(axis=2, keepdims=True) <= 0.8)
    telling = np.where(telling.any(axis=(1, 2), keepdims=True), telling, either)
    same = ((a == b) & telling).sum(axis=(1, 2)) / np.maximum(telling.sum(axis=(1, 2)), 1)
    return np.where((a == b).all(axis=(1, 2)), 1.0, same)


def hex_rows(matrix: np.ndarray) -> list[str]:
    return [row.tobytes().hex() for row in matrix]


def fingerprint_documents(docs: DataFrame, lexicon: np.ndarray) -> DataFrame:
    """Add `fingerprint`, a hexadecimal string, to every row.

    Equal texts get equal fingerprints; NULL counts as empty. A text without a term in the band is
    hashed as a whole. A column of that name is replaced; rows, repeated ones too, are all kept.
    """

    @F.arrow_udf("string")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(hex_rows(fingerprint_matrix(batch.fill_null(""), lexicon)), pa.string())

    return docs.withColumn("fingerprint", fingerprint("text"))


def sorted_id() -> Column:
    """What documents are sorted by; those without an id come first."""
    return F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))


def range_heads(docs: DataFrame, rows: int = RANGE_ROWS, most: int = 100_000) -> np.ndarray:
    """The smallest id of each range, for ranges of about `rows` documents however the ids are spaced.

    Only ids are sorted into ranges. Larger collections have larger ranges, not more than `most`.
    """
    ids = docs.select(sorted_id().alias("_id"))
    parts = min(max(1, -(-docs.count() // rows)), most)
    heads = ids.repartitionByRange(parts, "_id").groupBy(F.spark_partition_id()).agg(F.min("_id")).collect()
    return np.sort(np.array([r[1] for r in heads], np.int64))


def beside_next(docs: DataFrame) -> DataFrame:
    """Sort documents into ranges of ids, and end each range with the first document of the next.

    Adds `_range` and `_guest`, true for that last one. The highest range gets the first document of all.
    Each text is moved once. Documents without an id come first; those of equal id go by text.
    """
    heads = range_heads(docs)

    @F.arrow_udf("array<struct<_range: int, _guest: boolean>>")
    def places(ids: pa.Array) -> pa.Array:
        ids = np.asarray(ids)
        own = np.searchsorted(heads, ids, "right") - 1
        return pa.array(
            [[{"_range": k, "_guest": False}, *([{"_range": (k - 1) % len(heads), "_guest": True}] if head else [])]
             for k, head in zip(own.tolist(), (heads[own] == ids).tolist(), strict=True)],
            pa.list_(pa.struct([("_range", pa.int32()), ("_guest", pa.bool_())])))

    docs = docs.withColumn("_at", F.explode(places(sorted_id()))).select("doc_id", "text", "_at.*")
    return docs.repartition("_range").sortWithinPartitions("_range", "_guest", "doc_id", "text")


COMPARED = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
    " near_edited double, near_next double"
)


def compare_with_edits(docs: DataFrame, lexicon: np.ndarray) -> DataFrame:
    """Fingerprint every text next to an edited copy, whose second half the next document's beginning replaces.

    Returns `doc_id`, `n_chars`, both fingerprints, the SHA-256 of the edited text and the likeness of
    the text's fingerprint to the edited text's and to the next document's. NULL counts as empty. Of
    documents with the same id, the one whose text sorts next is the next. An empty table stays empty.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            for a in range(0, len(batch), 512):
                rows = pa.Table.from_batches([batch.slice(a, 512)])
                rows = pa.concat_tables([kept, rows]) if kept else rows
                kept = rows.slice(len(rows) - 1)
                texts = rows["text"].combine_chunks().fill_null("")
                own = ~np.asarray(rows["_guest"])[:-1]
                prints = fingerprint_matrix(texts, lexicon)
                texts = texts.to_pylist()
                edited = [t[: len(t) - len(t) // 2] + n[: len(t) // 2] for t, n, o in zip(texts, texts[1:], own, strict=False) if o]
                changed = fingerprint_matrix(pa.array(edited, pa.string()), lexicon)
                mine = prints[:-1][own]
                yield pa.RecordBatch.from_arrays(
                    [
                        rows["doc_id"].combine_chunks()[:-1].filter(pa.array(own)),
                        pa.array([len(t) for t, o in zip(texts, own, strict=False) if o], pa.int64()),
                        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                        pa.array(hex_rows(mine), pa.string()),
                        pa.array(hex_rows(changed), pa.string()),
                        pa.array(likeness(mine, changed)),
                        pa.array(likeness(mine, prints[1:][own])),
                    ],
                    names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
                )

    return beside_next(docs.select(F.col("doc_id").cast("long"), "text")).mapInArrow(compare, COMPARED)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies, with the likeness between them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return compare_with_edits(docs, learn_lexicon(docs))

"""How the sources of each language differ in their use of words.

Every source of a language and the language as a whole price each common term by its share of the
words. Two sources differ by the sum of their price differences. A task takes one pair of sources: it
gallops through their sorted term lists to find what they share, and prices shared, one-sided and
absent terms apart, so terms that neither has cost nothing.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.operators.joins import bounded_broadcast
from tillsight.session import materialize

#: Prices are parts of a thousand million; the smoothing adds so many occurrences to every term.
UNIT, SMOOTHING = 1_000_000_000, 5
#: A term is a run of ASCII letters and non-ASCII characters; ASCII letters are lower-cased.
TERM_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: Terms held in a task before their counts are handed on, and terms in a slice of the vocabulary.
HELD_TERMS, SLICE_TERMS = 200_000, 65_536
GROUP = ["lang", "source"]


def count_terms(docs: DataFrame) -> DataFrame:
    """`lang`, `source`, `term`, its occurrences `n` and its documents `docs`, summed within each task.

    A group's row with the empty term, which has no occurrences, tells that the group exists.
    """

    def rows(held: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (times, texts) in held.items():
            terms = list(times)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(terms), pa.binary()), pa.array([source] * len(terms), pa.binary()),
                 pa.array(terms, pa.binary()), pa.array(times.values(), pa.int64()),
                 pa.array([texts[t] for t in terms], pa.int64())],
                ["lang", "source", "term", "n", "docs"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict = {}
        for part in (batch.slice(k, 256) for batch in batches for k in range(0, len(batch), 256)):
            for lang, source, text in zip(*(c.to_pylist() for c in part.columns), strict=True):
                times, texts = held.setdefault((lang, source), (Counter({b"": 0}), Counter()))
                words = text.translate(TERM_BYTES).split()
                times.update(words)
                texts.update(set(words))
            if sum(len(times) for times, _ in held.values()) > HELD_TERMS:
                yield from rows(held)
                held = {}
        yield from rows(held)

    plain = docs.select(*[F.coalesce(c, F.lit("")).cast("binary").alias(c) for c in (*GROUP, "text")])
    counted = plain.mapInArrow(count, "lang binary, source binary, term binary, n long, docs long")
    return counted.select(*[F.col(c).cast("string").alias(c) for c in (*GROUP, "term")], "n", "docs")


def common_terms(counts: DataFrame, least_docs: int) -> DataFrame:
    """Counts of the terms in at least `least_docs` documents of their language, and the rows of the empty term.

    `all` is the term's count in the language and `first` marks one of its rows. The counts are dealt by
    term once, and summed by source and by language there.
    """
    dealt = counts.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")
    spread = dealt.withColumns({"docs": F.sum("docs").over(term), "all": F.sum("n").over(term),
                                "first": F.row_number().over(term.orderBy("source")) == 1})
    return spread.where((F.col("docs") >= least_docs) | (F.col("term") == "")).drop("docs")


def number_terms(common: DataFrame, langs: DataFrame) -> DataFrame:
    """Number the terms of each language from 0 within each `slice` of the vocabulary.

    A slice holds about SLICE_TERMS terms, however many there are.
    """
    cut = F.pmod(F.xxhash64("term"), F.ceil(F.col("terms") / SLICE_TERMS)).cast("int")
    place = F.dense_rank().over(Window.partitionBy("lang", "slice").orderBy("term")) - 1
    return common.join(bounded_broadcast(langs.select("lang", "terms")), "lang").withColumn("slice", cut).withColumn("id", place)


def price(times: Column, total: Column) -> Column:
    """The exact price of a term that occurs so many times; `total` is that of all terms, smoothing included."""
    return F.call_function("div", (times + SMOOTHING).cast("decimal(28,0)") * F.lit(UNIT).cast("decimal(10,0)"), total) + 1


def prices(times: np.ndarray | int, total: int) -> np.ndarray:
    """The same for numpy, by long division, as the products would not fit 64 bits."""
    rest, found = np.asarray(times, np.int64) + SMOOTHING, 0
    for _ in range(3):  # UNIT is 1000 three times over
        found, rest = found * 1000 + rest * 1000 // total, rest * 1000 % total
    return found + 1


def gallop(ids: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Place in `other` of the first id that is not below each of `ids`. Both are sorted and distinct.

    Ids count from 0 without gaps, so an id stands at its own number or before it: the search starts
    there, goes back in doubling steps and then halves the last step.
    """
    high = np.minimum(ids, len(other))
    low, step = high - 1, 1
    while (back := (low >= 0) & (other[low] >= ids)).any():
        high, step = np.where(back, low, high), step * 2
        low = np.where(back, np.maximum(low - step, -1), low)
    while (apart := high - low > 1).any():
        middle = (low + high) // 2
        above = apart & (other[middle] >= ids)
        high, low = np.where(above, middle, high), np.where(apart & ~above, middle, low)
    return high


def difference(a: tuple[np.ndarray, np.ndarray, int], b: tuple[np.ndarray, np.ndarray, int], terms: int) -> int:
    """Sum of the price differences of two groups over `terms` terms.

    A group is the sorted ids of its terms, their counts, and the total of all terms.
    """
    if len(a[0]) > len(b[0]):
        a, b = b, a
    (few, few_times, few_total), (many, many_times, many_total) = a, b
    none_few, none_many = prices(0, few_total), prices(0, many_total)
    at = gallop(few, many) if len(many) else np.zeros(len(few), np.int64)
    shared = at < len(many)
    shared[shared] = many[at[shared]] == few[shared]
    only_many = np.ones(len(many), bool)
    only_many[at[shared]] = False
    own, others = prices(few_times, few_total), prices(many_times, many_total)
    absent = terms - len(few) - int(only_many.sum())
    return int(
        np.abs(own[shared] - others[at[shared]]).sum() + np.abs(own[~shared] - none_many).sum()
        + np.abs(others[only_many] - none_few).sum() + absent * abs(none_few - none_many))


def pair_values(groups: DataFrame, numbered: DataFrame) -> DataFrame:
    """`lang`, `source`, `item` (another source of the language) and `value`, both ways.

    Each pair of groups is one task for each slice of the vocabulary, so no task holds more than two
    lists of about SLICE_TERMS terms.
    """
    lists = materialize(numbered.groupBy(*GROUP, "slice").agg(F.array_sort(F.collect_list(F.struct("id", "n"))).alias("own")))
    widths = lists.groupBy("lang", "slice").agg((F.max(F.element_at("own", -1)["id"]) + 1).alias("width"))
    sides = groups.join(widths, "lang").join(lists, [*GROUP, "slice"], "left")
    sides = materialize(sides.select(*GROUP, "slice", "width", "total", F.col("own.id").alias("ids"), F.col("own.n").alias("times")))
    others = groups.select("lang", F.col("source").alias("item"))
    paired = sides.join(others, "lang")
    key = ["lang", "slice", "a", "b"]
    values = [F.col(c).alias(c) for c in ("lang", "slice", "ids", "times", "total", "width")]  # columns of its own for each side
    left = paired.where("source < item").select(F.col("source").alias("a"), F.col("item").alias("b"), *values)
    right = paired.where("source > item").select(F.col("item").alias("a"), F.col("source").alias("b"), *values)

    def compare(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        side = lambda t: (*(np.asarray(t[c].combine_chunks().flatten()) for c in ("ids", "times")), t["total"][0].as_py())
        value = difference(side(left), side(right), left["width"][0].as_py())
        return pa.table({"lang": [key[0].as_py()], "a": [key[2].as_py()], "b": [key[3].as_py()], "value": [value]})

    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(compare, "lang string, a string, b string, value long")
    sums = found.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item")))
    return sums.select("lang", "value", F.explode(both).alias("p")).select("lang", "p.*", "value")


def source_divergence(docs: DataFrame, least_docs: int = 30, most_terms: int = 50) -> DataFrame:
    """For each source of a language, how far every other source is from it and which terms it favours.

    `docs` has `text`, `lang` and `source`; NULLs count as ''. Only terms in at least `least_docs`
    documents of the language take part. Rows of part `pair` name another source and the sum of all price
    differences, 0 if the language has no such terms. Rows of part `term` name up to `most_terms` terms
    that are dearer in the source than in its language, with the difference. `rank` counts from the
    largest value of a source and part; equal values go by the item's bytes. No documents give no rows.
    """
    found = materialize(common_terms(count_terms(docs), least_docs))
    common = found.where("term <> ''")
    langs = common.where("first").groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all").alias("words"))
    langs = materialize(langs.select("lang", "terms", (F.col("words") + SMOOTHING * F.col("terms")).alias("lang_total")))
    words = found.groupBy(*GROUP).agg(F.sum("n").alias("words")).join(langs, "lang", "left")
    total = F.col("words") + SMOOTHING * F.coalesce("terms", F.lit(0))
    groups = materialize(words.select(*GROUP, total.alias("total"), "lang_total"))

    pairs = groups.select(*GROUP).join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    values = pair_values(groups.select(*GROUP, "total"), number_terms(common, langs))
    pairs = pairs.join(values, [*GROUP, "item"], "left").select(
        *GROUP, F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).cast("long").alias("value"))
    dearer = price(F.col("n"), F.col("total")) - price(F.col("all"), F.col("lang_total"))
    favoured = common.join(bounded_broadcast(groups), GROUP).select(
        *GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), dearer.alias("value")).where("value > 0")
    place = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item"))
    top = favoured.withColumn("rank", place).where(F.col("rank") <= most_terms)
    return pairs.withColumn("rank", place).unionByName(top)


def document_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """The divergence of all sources of the documents."""
    return source_divergence(spark.read.parquet(f"{folder}/documents.parquet"))

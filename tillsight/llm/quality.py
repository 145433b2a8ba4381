"""Text quality classifier on learned subword embeddings.

A document is the mean of the embeddings of its hashed words, word pairs and character n-grams; a
softmax layer turns the mean into class probabilities. Embeddings and layer are trained in numpy by
stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.samples import held_out, labelled_texts
from tillsight.llm.text_arrays import WHITE, find_words, mix, pieces, word_hashes

BUCKET_BITS = 18
GOOD_ENOUGH = 0.3


def features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (buckets, first bucket of each text with the total last) per kind of feature.

    The kinds are words, pairs of neighbouring words, and runs of three and of four bytes.
    """
    down = np.uint64(64 - BUCKET_BITS)
    inside = ~WHITE[data]
    starts, ends, first = find_words(data, offsets, inside)
    words = word_hashes(data, starts, ends, inside)
    yield (words >> down).astype(np.int32), first
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])
    pairs[words[:-1] == words[1:]] = 0  # a word said twice is one feature, whatever the word
    counts = np.maximum(np.diff(first) - 1, 0)
    keep = np.ones(max(len(words) - 1, 0), bool)
    keep[first[1:-1][(first[1:-1] > 0) & (first[1:-1] < len(words))] - 1] = False
    yield (pairs[keep] >> down).astype(np.int32), np.concatenate([[0], np.cumsum(counts)])
    wide = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.uint32)
    three = wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16
    for size, codes in ((3, three), (4, three | wide[3:] << 24)):
        counts = np.maximum(np.diff(offsets) - size + 1, 0)
        keep = np.ones(len(data), bool)
        for back in range(1, size):
            at = offsets[1:] - back
            keep[at[at >= offsets[:-1]]] = False
        hashed = (codes[: len(data)][keep] * np.uint32(0x9E3779B1) ^ np.uint32(size)) >> np.uint32(32 - BUCKET_BITS)
        yield hashed.astype(np.int32), np.concatenate([[0], np.cumsum(counts)])


def sums_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum the values of each text; 0 for a text without any."""
    out = np.zeros(len(first) - 1)
    filled = first[1:] > first[:-1]
    if filled.any():
        out[filled] = np.add.reduceat(values, first[:-1][filled], dtype=np.float64)
    return out


@dataclass
class SubwordModel:
    """Embeddings (buckets x size), output layer (size x 2) and bias."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def bucket_scores(self) -> np.ndarray:
        """What one feature adds to the log-odds of label 1; the mean over a text is exact, as the layer is linear."""
        return (self.embeddings @ (self.output[:, 1] - self.output[:, 0])).astype(np.float32)


def train_model(texts: list[str], labels: list[int], size: int = 8, passes: int = 6, batch: int = 32, seed: int = 5,
                least_steps: int = 450) -> SubwordModel:
    """Fit embeddings and softmax layer by stochastic gradient descent.

    Few texts are read more often than `passes` times, as the embeddings need some `least_steps` to settle.
    """
    rng = np.random.default_rng(seed)
    model = SubwordModel(
        ((rng.random((1 << BUCKET_BITS, size)) - 0.5) / size).astype(np.float32),
        (rng.standard_normal((size, 2)) * 0.1).astype(np.float32),
        np.zeros(2, np.float32),
    )
    rows = []
    for text in texts:
        data = np.frombuffer(text.encode(), np.uint8)
        found = np.concatenate([b for b, _ in features(data, np.array([0, len(data)]))])
        rows.append(np.unique(found, return_counts=True))
    target = np.eye(2, dtype=np.float32)[np.asarray(labels, int)]
    batches = -(-len(rows) // batch)
    passes = max(passes, -(-least_steps // batches))
    steps = passes * batches
    step = 0
    for _ in range(passes):
        order = rng.permutation(len(rows))
        for a in range(0, len(rows), batch):
            rate = np.float32(4.0 * (1 - step / steps))
            step += 1
            own = [k for k in order[a : a + batch] if len(rows[k][0])]
            if not own:
                continue
            ids = np.concatenate([rows[k][0] for k in own])
            share = np.concatenate([rows[k][1] / rows[k][1].sum() for k in own]).astype(np.float32)[:, None]
            sizes = np.array([len(rows[k][0]) for k in own])
            means = np.add.reduceat(model.embeddings[ids] * share, np.cumsum(sizes) - sizes)
            logits = means @ model.output + model.bias
            probs = np.exp(logits - logits.max(axis=1, keepdims=True))
            wrong = probs / probs.sum(axis=1, keepdims=True) - target[own]
            back = wrong @ model.output.T
            model.output -= rate / len(own) * means.T @ wrong
            model.bias -= rate / len(own) * wrong.sum(axis=0)
            np.add.at(model.embeddings, ids, -rate * np.repeat(back, sizes, axis=0) * share)
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, per_class: int = 1200, width: int = 1500) -> SubwordModel:
    """Fit a model to the documents that `labels.quality` marks.

    It learns from about `per_class` texts of each label, a stretch of `width` characters of each.
    Without labelled documents every text gets the score 0.5.
    """
    rows = labelled_texts(docs, labels, "quality", per_class, width)
    if not rows:
        return SubwordModel(np.zeros((1 << BUCKET_BITS, 1), np.float32), np.zeros((1, 2), np.float32), np.zeros(2, np.float32))
    return train_model([t for t, _ in rows], [y for _, y in rows])


def score_quality(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Add `score`, the probability that a text is of good quality, to every row.

    Only `text` is read, all of it. A NULL or empty text has no features; its score follows from the
    bias alone. A column named `score` is replaced; rows, repeated ones too, are all kept.
    """
    scores, bias = model.bucket_scores(), float(model.bias[1] - model.bias[0])

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [np.zeros(0)]
            for data, offsets in pieces(batch):
                total, count = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
                for buckets, first in features(data, offsets):
                    total += sums_by_text(scores[buckets], first)
                    count += np.diff(first)
                found.append(1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + bias, -30, 30))))
            yield pa.array(np.concatenate(found))

    return docs.withColumn("score", score("text"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from labelled documents that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = learn_quality(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = score_quality(docs, model)
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_ENOUGH).cast("int").alias("predicted"),
    )

"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads windows of a text's UTF-8 bytes in both directions and labels every position;
the mean of the position probabilities gives the document's. It is trained here in numpy by
backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.samples import held_out, spread_sample, unused, window_of
from tillsight.llm.text_arrays import pieces

SPAN = 64
UNKNOWN = "und"


@dataclass
class ByteNetwork:
    """Weights: per direction an input table (256 x 3H) and a state matrix (H x 3H); the output layer."""

    languages: list[str]
    tables: list[np.ndarray]
    states: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray

    @property
    def weights(self) -> list[np.ndarray]:
        return [*self.tables, *self.states, self.output, self.bias]


def new_network(languages: list[str], hidden: int, rng: np.random.Generator) -> ByteNetwork:
    draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
    return ByteNetwork(
        languages,
        [draw(256, 3 * hidden, scale=0.3) for _ in range(2)],
        [draw(hidden, 3 * hidden, scale=hidden**-0.5) for _ in range(2)],
        draw(2 * hidden, len(languages), scale=0.3),
        np.zeros(len(languages), np.float32),
    )


def gate(x: np.ndarray) -> np.ndarray:
    """Piecewise linear sigmoid."""
    return np.clip(x * np.float32(0.25) + np.float32(0.5), 0, 1)


def read_states(codes: np.ndarray, table: np.ndarray, state: np.ndarray, keep: bool = False):
    """Run one direction over codes (steps x windows); yields H x windows after each step.

    With `keep`, yields what backpropagation needs as well.
    """
    h_size = state.shape[0]
    rows, turned = np.ascontiguousarray(table.T), np.ascontiguousarray(state.T)
    h = np.zeros((h_size, codes.shape[1]), np.float32)
    for step in codes:
        x, g = rows.take(step, axis=1), turned @ h
        both = gate(x[: 2 * h_size] + g[: 2 * h_size])
        update, reset = both[:h_size], both[h_size:]
        new = np.tanh(x[2 * h_size :] + reset * g[2 * h_size :])
        old, h = h, new + update * (h - new)
        yield (h, old, update, reset, new, g[2 * h_size :]) if keep else h


def softmax(x: np.ndarray) -> np.ndarray:
    """Over the first axis."""
    x = np.exp(x - x.max(axis=0))
    return x / x.sum(axis=0)


def gradients(net: ByteNetwork, codes: np.ndarray, target: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Mean cross-entropy over all positions and its gradients, by backpropagation through time."""
    steps, windows = codes.shape
    h_size = net.states[0].shape[0]
    runs = [list(read_states(codes[::way], net.tables[k], net.states[k], True)) for k, way in enumerate((1, -1))]
    seen = np.stack([np.concatenate([runs[0][t][0], runs[1][steps - 1 - t][0]]) for t in range(steps)])
    logits = np.einsum("hc,thn->ctn", net.output, seen, optimize=True) + net.bias[:, None, None]
    probs = softmax(logits)
    right = probs[target, :, np.arange(windows)]
    probs[target, :, np.arange(windows)] -= 1
    probs /= steps * windows
    d_output = np.einsum("thn,ctn->hc", seen, probs, optimize=True)
    d_seen = np.einsum("hc,ctn->thn", net.output, probs, optimize=True)
    d_tables, d_states = [], []
    for k, way in enumerate((1, -1)):
        above = d_seen[::way, k * h_size : (k + 1) * h_size]
        d_state, d_h, inputs = np.zeros_like(net.states[k]), np.zeros((h_size, windows), np.float32), []
        for t in range(steps - 1, -1, -1):
            _, old, update, reset, new, inner = runs[k][t]
            d_h = d_h + above[t]
            d_new = d_h * (1 - update) * (1 - new * new)
            open_gates = [(g > 0) & (g < 1) for g in (update, reset)]
            d_update = d_h * (old - new) * open_gates[0] * np.float32(0.25)
            d_reset = d_new * inner * open_gates[1] * np.float32(0.25)
            d_inner = np.concatenate([d_update, d_reset, d_new * reset])
            inputs.append(np.concatenate([d_update, d_reset, d_new]))
            d_state += old @ d_inner.T
            d_h = d_h * update + net.states[k] @ d_inner
        flat = codes[::way][::-1].ravel()
        hot = np.zeros((256, flat.size), np.float32)
        hot[flat, np.arange(flat.size)] = 1
        d_tables.append(hot @ np.stack(inputs).transpose(0, 2, 1).reshape(flat.size, -1))
        d_states.append(d_state)
    return float(-np.log(right + 1e-9).mean()), [*d_tables, *d_states, d_output, probs.sum(axis=(1, 2))]


def windows_of(data: np.ndarray) -> np.ndarray:
    """The bytes of one text as windows of SPAN; the last one is filled up with blanks."""
    return np.pad(data, (0, -len(data) % SPAN), constant_values=32).reshape(-1, SPAN)


def train_network(
    texts: list[str], languages: list[str], hidden: int = 8, steps: int = 300, batch: int = 128, seed: int = 7
) -> ByteNetwork:
    """Fit the network to texts with known languages; every language gets the same weight."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    pools = []
    for name in names:
        own = [windows_of(np.frombuffer(t.encode(), np.uint8)) for t, lang in zip(texts, languages, strict=True) if lang == name and t]
        pools.append(np.concatenate(own) if own else np.full((1, SPAN), 32, np.uint8))
    net = new_network(names, hidden, rng)
    first = [np.zeros_like(w) for w in net.weights]
    second = [np.zeros_like(w) for w in net.weights]
    for step in range(1, steps + 1):
        target = rng.integers(0, len(names), batch)
        codes = np.stack([pools[k][rng.integers(0, len(pools[k]))] for k in target]).T
        _, grads = gradients(net, codes, target)
        norm = max(1.0, float(np.sqrt(sum((g * g).sum() for g in grads))))
        rate = 0.02 * (1 - step / (steps + 1)) + 0.001
        for w, g, m, v in zip(net.weights, grads, first, second, strict=True):
            g = g / norm
            m += (g - m) * 0.1
            v += (g * g - v) * 0.01
            w -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return net


def position_probabilities(net: ByteNetwork, codes: np.ndarray) -> np.ndarray:
    """Probabilities (languages x steps x windows) of every position of codes (steps x windows)."""
    h_size = net.states[0].shape[0]
    logits = np.empty((len(codes), len(net.languages), codes.shape[1]), np.float32)
    for t, h in enumerate(read_states(codes, net.tables[0], net.states[0])):
        np.matmul(net.output[:h_size].T, h, out=logits[t])
    for t, h in enumerate(read_states(codes[::-1], net.tables[1], net.states[1])):
        logits[len(codes) - 1 - t] += net.output[h_size:].T @ h
    logits += net.bias[:, None]
    return softmax(logits.transpose(1, 0, 2))


def document_probabilities(net: ByteNetwork, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mean position probabilities of each text (texts x languages); zeros for an empty text."""
    sizes = np.diff(offsets)
    rows = -(-sizes // SPAN)
    first = np.concatenate([[0], np.cumsum(rows)])
    out = np.zeros((len(sizes), len(net.languages)))
    if not first[-1]:
        return out
    codes = np.full(first[-1] * SPAN, 32, np.uint8)
    codes[np.arange(len(data)) + np.repeat(first[:-1] * SPAN - offsets[:-1], sizes)] = data
    real = np.full(first[-1], SPAN)
    real[first[1:][sizes > 0] - 1] = (sizes[sizes > 0] - 1) % SPAN + 1
    codes = codes.reshape(-1, SPAN).T.copy()
    filled = sizes > 0
    block = 4096
    sums = np.empty((len(net.languages), first[-1]))
    for a in range(0, first[-1], block):
        probs = position_probabilities(net, codes[:, a : a + block])
        probs *= np.arange(SPAN)[:, None] < real[a : a + block]
        sums[:, a : a + block] = probs.sum(axis=1)
    out[filled] = (np.add.reduceat(sums, first[:-1][filled], axis=1) / sizes[filled]).T
    return out


def learn_languages(docs: DataFrame, per_language: int = 400, width: int = 600) -> ByteNetwork:
    """Fit a network to `text` and `lang`.

    It learns from about `per_language` texts of each language, a stretch of `width` characters of each.
    Without documents that have a doc_id and a lang it knows no language, and every text is `und`.
    """
    texts = window_of(F.coalesce("text", F.lit("")), F.col("doc_id"), width)
    rows = spread_sample(docs.select("doc_id", "lang", "text"), "lang", per_language)
    rows = sorted(rows.select("doc_id", "lang", texts.alias("text")).collect(), key=lambda r: (r.doc_id, r.text))
    return train_network([r.text for r in rows] or [""], [r.lang for r in rows] or [UNKNOWN])


def identify_languages(docs: DataFrame, net: ByteNetwork) -> DataFrame:
    """Add `lang_pred` and `score`, the probability of that language, to every row.

    Only `text` is read. A NULL text and one without letters get the language `und` and score 0.
    Columns that already have these names are replaced; rows, repeated ones too, are all kept.
    """

    @F.arrow_udf("struct<lang_pred string, score double>")
    def label(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            probs = [document_probabilities(net, *piece) for piece in pieces(batch)]
            probs = np.concatenate(probs) if probs else np.zeros((0, len(net.languages)))
            best = probs.argmax(axis=1)
            yield pa.StructArray.from_arrays(
                [pa.array(np.array(net.languages, object)[best], pa.string()), pa.array(np.clip(probs.max(axis=1), 0, 1))],
                ["lang_pred", "score"],
            )

    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(net.languages != [UNKNOWN])
    own = unused(docs, "_found")
    found = docs.withColumn(own, label("text"))
    return found.withColumns(
        {
            "lang_pred": F.when(known, F.col(f"{own}.lang_pred")).otherwise(UNKNOWN),
            "score": F.when(known, F.col(f"{own}.score")).otherwise(0.0),
        }
    ).drop(own)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    net = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    found = identify_languages(docs.select("doc_id", "text"), net)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")

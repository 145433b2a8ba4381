"""Byte-pair encoding and decoding with a word transducer in front of the merges.

The frequent words of a collection are compiled, with their token ids, into a minimal acyclic
automaton that shares both beginnings and endings. Tasks map it into memory and look words up there;
any other word goes through the tokenizer's own merges, many words at a time, so the ids are exact.
"""

from __future__ import annotations

import json
import os
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.text_arrays import text_runs

#: White space as Unicode defines it, for use inside a character class.
SPACE = r"\t-\r \x85\xa0  -     　"
#: How byte-level tokenizers part a text: letters, digits, contractions, signs, white space.
WORD = regex.compile(
    rf" ?\p{{L}}+| ?\p{{N}}+|'(?:[stmd]|re|ve|ll)| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
NONE = np.int64(1 << 62)
MOST_KEPT = 300_000


def byte_letters() -> dict[str, int]:
    """The printable character by which vocabulary files write each byte, with the byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indices start, start + 1 ... of all ranges in turn."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))


@dataclass
class Vocabulary:
    """Token bytes (all in a row, with offsets), merges sorted by pair, and tokens that stand for fixed strings."""

    data: np.ndarray
    offsets: np.ndarray
    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    special: dict[str, int]


def read_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level tokenizer file (tokenizer.json)."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    letters, ids = byte_letters(), stored["model"]["vocab"]
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    tokens = {i: bytes(letters[c] for c in t) for t, i in ids.items()} | {i: t.encode() for t, i in special.items()}
    held = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
    merges = [m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]]
    pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
    order = np.argsort(pairs)
    return Vocabulary(
        np.frombuffer(b"".join(held), np.uint8),
        np.concatenate([[0], np.cumsum([len(t) for t in held])]),
        np.array([ids[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])], np.int64),
        pairs[order],
        order.astype(np.int64),
        np.array([ids[a + b] for a, b in merges], np.int64)[order],
        special,
    )


def merge_words(vocabulary: Vocabulary, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of words whose bytes follow each other in `data`, and the number of ids of each word.

    In each turn every word joins all places of its earliest merge; the words that allow no merge are done.
    """
    ids, owner = vocabulary.byte_ids[data], np.repeat(np.arange(len(sizes)), sizes)
    done_ids, done_owner = [], []
    while len(ids):
        key = ids[:-1] << 32 | ids[1:]
        at = np.minimum(np.searchsorted(vocabulary.pairs, key), len(vocabulary.pairs) - 1)
        known = (vocabulary.pairs[at] == key) & (owner[:-1] == owner[1:])
        rank = np.append(np.where(known, vocabulary.ranks[at], NONE), NONE)
        heads = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        lengths = np.diff(np.append(heads, len(ids)))
        least = np.repeat(np.minimum.reduceat(rank, heads), lengths)
        over = least == NONE
        done_ids.append(ids[over])
        done_owner.append(owner[over])
        chosen = (rank == least) & ~over
        place = np.arange(len(ids))
        before = np.maximum.accumulate(np.where(chosen, -1, place))  # of a row of overlapping places every other one
        chosen &= (place - before) % 2 == 1
        ids[chosen] = vocabulary.merged[at[chosen[:-1]]]
        keep = ~over
        keep[1:] &= ~chosen[:-1]
        ids, owner = ids[keep], owner[keep]
    if not done_ids:
        return np.zeros(0, np.int64), np.zeros(len(sizes), np.int64)
    ids, owner = np.concatenate(done_ids), np.concatenate(done_owner)
    return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(sizes))


@dataclass
class Transducer:
    """An acyclic automaton whose transitions add up to a word's number, and the ids of each number.

    `keys` holds state << 8 | byte in ascending order; `final` marks states where a word ends.
    """

    keys: np.ndarray
    targets: np.ndarray
    added: np.ndarray
    final: np.ndarray
    ids: np.ndarray
    offsets: np.ndarray

    def find(self, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The number of each word, or -1."""
        found = np.full(len(sizes), -1)
        alive = np.flatnonzero(sizes > 0) if len(self.keys) else np.zeros(0, int)
        starts, state, number, step = np.cumsum(sizes) - sizes, np.zeros(len(alive), int), np.zeros(len(alive), int), 0
        while len(alive):
            key = state << 8 | data[starts[alive] + step]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            on = self.keys[at] == key
            alive, at, step = alive[on], at[on], step + 1
            state, number = self.targets[at], number[on] + self.added[at]
            over = sizes[alive] == step
            ends = over & self.final[state]
            found[alive[ends]] = number[ends]
            alive, state, number = alive[~over], state[~over], number[~over]
        return found


def compile_words(vocabulary: Vocabulary, words: list[str]) -> Transducer:
    """Build the minimal automaton of the words; equal endings are merged as soon as no later word can change them."""
    encoded = sorted({w.encode() for w in words})
    known: dict[tuple, int] = {}
    states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []

    def settle(node: list) -> int:
        form = (node[0], tuple(node[1]))
        if form not in known:
            known[form] = len(states)
            states.append(form)
        return known[form]

    path, last = [[False, []]], b""
    for word in [*encoded, b""]:
        shared = next((k for k, (a, b) in enumerate(zip(word, last, strict=False)) if a != b), min(len(word), len(last)))
        while len(path) > shared + 1:
            child = settle(path.pop())
            path[-1][1].append((last[len(path) - 1], child))
        path += [[False, []] for _ in word[shared:]]
        path[-1][0] |= bool(word)
        last = word
    root = settle(path[0])
    below = []  # words that can still be ended from a state; children come before their parents
    keys, targets, added = [], [], []
    for number, (final, moves) in enumerate(states):
        passed = int(final)
        for byte, child in moves:
            keys.append((0 if number == root else number + 1) << 8 | byte)
            targets.append(child + 1)
            added.append(passed)
            passed += below[child]
        below.append(passed)
    order = np.argsort(np.array(keys, np.int64))
    sizes = np.array([len(w) for w in encoded], np.int64)
    ids, counts = merge_words(vocabulary, np.frombuffer(b"".join(encoded), np.uint8), sizes)
    return Transducer(
        np.array(keys, np.int64)[order],
        np.array(targets, np.int64)[order],
        np.array(added, np.int64)[order],
        np.array([False, *(f for f, _ in states)]),
        ids,
        np.concatenate([[0], np.cumsum(counts)]),
    )


def mapped(parts: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The arrays as views of a nameless file that is mapped into memory and vanishes with the process."""
    out = {}
    with tempfile.TemporaryFile() as file:
        for name, part in parts.items():
            if not len(part):
                out[name] = part
                continue
            at = -(-file.tell() // 64) * 64
            file.seek(at)
            file.write(part.tobytes())
            file.flush()
            out[name] = np.memmap(file, part.dtype, "r", at, part.shape)
            file.seek(0, 2)
    return out


class Encoder:
    """Token ids of texts. Each word is looked up or merged when it is first seen, and kept for the next texts."""

    def __init__(self, vocabulary: Vocabulary, transducer: Transducer) -> None:
        self.vocabulary, self.transducer = vocabulary, transducer
        parts = sorted(vocabulary.special, key=len, reverse=True)
        self.fixed = regex.compile("(" + "|".join(map(regex.escape, parts)) + ")") if parts else None
        self.forget()

    def forget(self) -> None:
        self.new: list[str] = []
        encoder = self

        class Numbers(dict):
            def __missing__(self, word: str) -> int:
                encoder.new.append(word)
                self[word] = number = len(self)
                return number

        self.numbers = Numbers({text: k for k, text in enumerate(self.vocabulary.special)})
        self.ids = np.array(list(self.vocabulary.special.values()), np.int64)
        self.sizes = np.ones(len(self.ids), np.int64)

    def learn(self) -> None:
        """Find the ids of the words that came up since the last call."""
        words, self.new = [w.encode("utf-8", "replace") for w in self.new], []
        data, sizes = np.frombuffer(b"".join(words), np.uint8), np.array([len(w) for w in words], np.int64)
        found = self.transducer.find(data, sizes)
        rest = found < 0
        starts = np.cumsum(sizes) - sizes
        ids, counts = merge_words(self.vocabulary, data[spread(starts[rest], sizes[rest])], sizes[rest])
        pool = np.concatenate([self.transducer.ids, ids])
        first, size = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        first[~rest] = self.transducer.offsets[found[~rest]]
        size[~rest] = np.diff(self.transducer.offsets)[found[~rest]]
        first[rest], size[rest] = len(self.transducer.ids) + np.cumsum(counts) - counts, counts
        self.ids = np.concatenate([self.ids, pool[spread(first, size)]])
        self.sizes = np.concatenate([self.sizes, size])

    def split(self, text: str) -> list[str]:
        if self.fixed is None or not self.fixed.search(text):
            return WORD.findall(text)
        parts = self.fixed.split(text)
        return [w for k, part in enumerate(parts) for w in ([part] if k % 2 else WORD.findall(part))]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and their offsets."""
        if len(self.numbers) > MOST_KEPT:
            self.forget()
        counts, numbers = [0], [np.zeros(0, np.int64)]
        for text in texts:
            words = self.split(text)
            numbers.append(np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)))
            counts.append(len(words))
        if self.new:
            self.learn()
        numbers = np.concatenate(numbers)
        sizes = self.sizes[numbers]
        starts = np.cumsum(self.sizes) - self.sizes
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[spread(starts[numbers], sizes)], ends[np.cumsum(counts)]


def frequent_words(docs: DataFrame, most: int = 20_000) -> list[str]:
    """The commonest words of letters over all texts, each with the blank before it.

    Words that are rarer than one in 50 texts are left out first, so that few reach the driver.
    """
    words = docs.select(F.explode(F.split("text", " ")).alias("word")).where(F.col("word").rlike(r"^\p{L}+$"))
    counts = words.groupBy("word").count().where(F.col("count") >= docs.count() / 50)
    top = counts.orderBy(F.desc("count"), "word").limit(most)
    return [" " + r.word for r in top.collect()]


def decode_ids(vocabulary: Vocabulary, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
    """The text of each row of ids; bytes that form no character give the replacement character."""
    sizes = np.diff(vocabulary.offsets)[ids]
    data = vocabulary.data[spread(vocabulary.offsets[ids], sizes)].tobytes()
    ends = np.concatenate([[0], np.cumsum(sizes)])[offsets].tolist()
    return [data[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:], strict=False)]


def code_documents(docs: DataFrame, vocabulary: Vocabulary, transducer: Transducer) -> DataFrame:
    """Add `ids`, the token ids of the whole text, and `decoded`, the text that they stand for.

    NULL counts as empty and gives no ids. Columns of these names are replaced; all rows are kept.
    Both are made in one Python worker and given back in small steps, which keeps memory low.
    """
    parts = docs.sparkSession.sparkContext.broadcast((vocabulary, vars(transducer)))

    @F.arrow_udf("struct<ids array<int>, decoded string>")
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(parts.value[0], Transducer(**mapped(parts.value[1])))
        for batch in batches:
            for texts in text_runs(batch):
                ids, offsets = encoder.encode(texts)
                lists = pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))
                decoded = pa.array(decode_ids(parts.value[0], ids, offsets), pa.string())
                yield pa.StructArray.from_arrays([lists, decoded], ["ids", "decoded"])

    coded = docs.withColumn("_coded", code("text"))
    return coded.withColumns({"ids": F.col("_coded.ids"), "decoded": F.col("_coded.decoded")}).drop("_coded")


def tokenize_corpus(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Add `ids` and `decoded` to every row, with a transducer of the corpus's own frequent words."""
    vocabulary = read_vocabulary(vocabulary_file)
    transducer = compile_words(vocabulary, frequent_words(docs))
    return code_documents(docs, vocabulary, transducer)


def token_digests(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the text they decode to."""
    coded = tokenize_corpus(docs.select("doc_id", "text"), vocabulary_file)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, folder: str, vocabulary_file: str | None = None) -> DataFrame:
    """Token digests of every document; the vocabulary is by default that in the folder TOKENIZER_DIR names."""
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"), path)

"""Toxicity scores from a lexicon whose terms are found in spite of a misspelling.

A Levenshtein automaton that allows one edit is intersected with the trie of the lexicon. The result
is one deterministic automaton, which reads all words of a block of texts side by side. The window
around each hit tells abuse from quotation: a quoted or reported term counts little.

A term is a word, or a stem such as `idiot*`, which stands for all words that begin with it. Word forms
that are each too rare to judge are judged together by their stem.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterator
from dataclasses import dataclass
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.samples import held_out, labelled_texts
from tillsight.llm.text_arrays import PIECE_BYTES, find_words

#: Terms of fewer letters must match exactly. Stems need more letters, as any ending fits them.
FUZZY_LENGTH, FUZZY_STEM = 5, 7
#: Letters of the shortest stem, and toxic texts that must use it, as one text repeats its own topic.
STEM_LENGTH, STEM_TEXTS = 5, 3
WINDOW = 60
QUOTED_WEIGHT = 0.15
QUOTE_MARKS = re.compile("[\"“”„«»]")
REPORTING = re.compile(r"\b(quot(e|es|ed|ing)|said|says|wrote|writes|called|the (word|term)s?)\b", re.I)
#: Letters and digits of code points; above ASCII all but Latin signs and general punctuation.
LETTERS = np.ones(0x110000, bool)
LETTERS[:0xC0] = False
LETTERS[0x2000:0x2070] = LETTERS[0x3000:0x3003] = LETTERS[[0xD7, 0xF7]] = False
LETTERS[[*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", 0xAA, 0xB5, 0xBA]] = True
#: Runs of them, marks that combine with a letter included.
WORD = re.compile("[0-9A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u1fff\u2070-\u2fff\u3003-\U0010ffff]+")


@dataclass
class TermAutomaton:
    """moves[state, letter class] is the next state, 0 the dead one; found[state] is 2 x term + edits, or -1."""

    terms: list[str]
    letters: dict[str, int]
    moves: np.ndarray
    found: np.ndarray

    @property
    def longest(self) -> float:
        """Letters of the longest word that can match; a stem sets no limit."""
        return max((np.inf if t.endswith("*") else len(t) + 1 for t in self.terms), default=0)


def build_automaton(terms: list[str]) -> TermAutomaton:
    """Intersect the one-edit Levenshtein automaton with the trie of the terms."""
    children: list[dict[str, int]] = [{}]
    ends: dict[int, int] = {}
    stems = set()
    for number, term in enumerate(terms):
        node = 0
        for letter in term.rstrip("*"):
            if letter not in children[node]:
                children.append({})
                children[node][letter] = len(children) - 1
            node = children[node][letter]
        ends[node] = number
        if term.endswith("*"):
            stems.add(node)

    def after(state: frozenset, letter: str) -> frozenset:
        """(node, edits) pairs after one more letter: a match, a changed, an extra or a left-out letter."""
        out = set()
        for node, edits in state:
            if node in stems:
                out.add((node, edits))
            if letter in children[node]:
                out.add((children[node][letter], edits))
            if not edits:
                out.add((node, 1))
                for child in children[node].values():
                    out.add((child, 1))
                    if letter in children[child]:
                        out.add((children[child][letter], 1))
        return frozenset((n, e) for n, e in out if not (e and (n, 0) in out))

    def accepted(state: frozenset) -> int:
        hits = [(e, ends[n]) for n, e in state if n in ends]
        hits += [(1, ends[c]) for n, e in state if not e for c in children[n].values() if c in ends]
        hits = [(e, t) for e, t in hits if not e or len(terms[t]) >= (FUZZY_STEM + 1 if terms[t].endswith("*") else FUZZY_LENGTH)]
        edits, _, term = min(((e, -len(terms[t]), t) for e, t in hits), default=(-1, 0, 0))
        return 2 * term + edits

    letters = {c: k + 1 for k, c in enumerate(sorted({c for t in terms for c in t.rstrip("*")}))}
    begin = frozenset([(0, 0)])
    numbers, todo, rows = {frozenset(): 0, begin: 1}, [frozenset(), begin], []
    for state in todo:
        row = np.zeros(len(letters) + 1, np.int32)
        near = {c for n, e in state for c in children[n]}
        near |= {c for n, e in state if not e for child in children[n].values() for c in children[child]}
        for letter in ["", *sorted(near)]:  # "" stands for any letter that leads no further
            reached = after(state, letter)
            if reached not in numbers:
                numbers[reached] = len(todo)
                todo.append(reached)
            if letter:
                row[letters[letter]] = numbers[reached]
            else:
                row[:] = numbers[reached]
        rows.append(row)
    return TermAutomaton(terms, letters, np.array(rows), np.array([accepted(s) for s in todo]))


def find_terms(automaton: TermAutomaton, texts: list[str]) -> Iterator[tuple[int, int, int, int]]:
    """Yield (text number, start, end, 2 x term + edits) of every hit."""
    classes = np.zeros(0x110000, np.uint16 if len(automaton.letters) < 1 << 16 else np.int32)
    for letter, number in automaton.letters.items():
        classes[ord(letter)] = number
        if len(letter.upper()) == 1:
            classes[ord(letter.upper())] = number
    a = 0
    while a < len(texts):
        b, size = a, 0
        while b < len(texts) and (b == a or size + len(texts[b]) <= PIECE_BYTES):
            size += len(texts[b])
            b += 1
        codes = np.frombuffer("".join(texts[a:b]).encode("utf-32-le", "replace"), np.uint32)
        offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts[a:b]])])
        starts, ends, _ = find_words(codes, offsets, LETTERS[codes])
        short = ends - starts <= automaton.longest
        starts, ends = starts[short], ends[short]
        alive, state = np.arange(len(starts)), np.ones(len(starts), np.int32)
        at = starts.copy()
        hits = []
        while len(alive):
            state = automaton.moves[state, classes[codes[at]]]
            at += 1
            over = at == ends[alive]
            done = over & (automaton.found[state] >= 0)
            hits.append(np.stack([alive[done], automaton.found[state[done]]]))
            on = ~over & (state > 0)
            alive, state, at = alive[on], state[on], at[on]
        hits = np.concatenate(hits, axis=1) if hits else np.zeros((2, 0), int)
        for word, found in hits[:, np.argsort(hits[0])].T.tolist():
            text = int(np.searchsorted(offsets, starts[word], "right")) - 1
            yield a + text, int(starts[word] - offsets[text]), int(ends[word] - offsets[text]), found
        a = b


def is_quoted(text: str, start: int, end: int) -> bool:
    """True if the window around a hit has quotation marks on both sides, or a reporting word before it."""
    before, behind = text[max(0, start - WINDOW) : start], text[end : end + WINDOW]
    return bool(QUOTE_MARKS.search(before) and QUOTE_MARKS.search(behind) or REPORTING.search(before))


@dataclass
class ToxicityModel:
    """An automaton, the weight of each (term, edits), and slope and offset of the logistic score."""

    automaton: TermAutomaton
    weights: np.ndarray
    slope: float
    offset: float

    def evidence(self, texts: list[str]) -> np.ndarray:
        out = np.zeros(len(texts))
        for text, start, end, found in find_terms(self.automaton, texts):
            if self.weights[found] > 0:
                out[text] += self.weights[found] * (QUOTED_WEIGHT if is_quoted(texts[text], start, end) else 1)
        return np.log1p(out)

    def scores(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * self.evidence(texts) + self.offset)))


def count_stems(seen: list[Counter], fewest: float) -> list[Counter]:
    """For clean and toxic texts, in how many a form of each stem stands, summed over the forms.

    Stems of a single form are left out, and those that come to less than `fewest` in toxic texts.
    """
    found, forms, size = [Counter(), Counter()], list(seen[1]), STEM_LENGTH
    while forms:
        forms = [w for w in forms if len(w) >= size]
        sums, kinds = Counter(), Counter(w[:size] for w in forms)
        for word in forms:
            sums[word[:size]] += seen[1][word]
        forms = [w for w in forms if kinds[w[:size]] > 1 and sums[w[:size]] >= fewest]
        found[1].update({w[:size] + "*": sums[w[:size]] for w in forms})
        size += 1
    for word, texts in seen[0].items():
        for stem in stems_of(word, found[1]):
            found[0][stem] += texts
    return found


def stems_of(word: str, stems: Container[str]) -> list[str]:
    """Those of the stems that the word begins with; a longer one only if all shorter ones are there."""
    sizes = range(STEM_LENGTH, len(word) + 1)
    return list(takewhile(stems.__contains__, (word[:size] + "*" for size in sizes)))


def learn_terms(texts: list[str], labels: np.ndarray, least: float = 16.0, ratio: float = 12.0) -> list[str]:
    """Words and stems that stand in toxic texts far too often for chance.

    A term must be `ratio` times as frequent there as in other texts, and the log-likelihood ratio
    against an even spread must reach `least`, which rules out chance finds in a large vocabulary.
    The forms of a stem are counted together, so none of them needs to be frequent by itself.
    Toxic texts count for a term only as far as its neighbours differ, so that copies of one text
    do not make its words look toxic.
    """
    seen = [Counter(), Counter()]
    for text, label in zip(texts, labels, strict=True):
        seen[label].update({w for w in WORD.findall(text.lower()) if len(w) > 2})
    clean, toxic = max(1, int((labels == 0).sum())), max(1, int((labels == 1).sum()))
    even = toxic / (toxic + clean)
    stems = count_stems(seen, least / -np.log(even) if even < 1 else np.inf)
    likely = {w for w, t in seen[1].items() if t / toxic >= ratio * (seen[0][w] / clean)}
    places, settings, users = set(), Counter(), Counter()
    for text, label in zip(texts, labels, strict=True):
        words = ["", *WORD.findall(text.lower()), ""] if label else []
        used = set()
        for k, word in enumerate(words[1:-1]):
            under = stems_of(word, stems[1])
            place = (word, hash((words[k], words[k + 2])))
            if (under or word in likely) and place not in places:
                places.add(place)
                settings.update([word, *under])
                used.update(under)
        users.update(used)
    strength = {}
    for term in [*likely, *(s for s in stems[1] if users[s] >= STEM_TEXTS)]:
        counts = stems if term.endswith("*") else seen
        t, c = min(counts[1][term], settings[term]), counts[0][term]
        likelihood = t * np.log(t / (t + c) / even) + (c * np.log(c / (t + c) / (1 - even)) if c else 0)
        if (t / toxic) >= ratio * (c / clean) and likelihood >= least:
            strength[term] = likelihood
    kept = [term for term in strength if not term.endswith("*")]
    roots: list[str] = []  # of stems that begin alike, the one with the strongest evidence
    for term in sorted(strength.keys() - set(kept), key=lambda x: (-strength[x], -len(x), x)):
        if not any(term.startswith(r[:-1]) or r.startswith(term[:-1]) for r in roots):
            roots.append(term)
    return sorted(kept + roots)


def train_toxicity(texts: list[str], labels: list[int]) -> ToxicityModel:
    """Learn lexicon, weights and score from labelled texts."""
    y = np.asarray(labels, int)
    model = ToxicityModel(build_automaton(learn_terms(texts, y)), np.zeros(0), 1.0, 0.0)
    counts = np.zeros((2, 2 * len(model.automaton.terms)))
    for text, found in {(text, found) for text, _, _, found in find_terms(model.automaton, texts)}:
        counts[y[text], found] += 1
    share = counts / np.maximum(np.bincount(y, minlength=2), 1)[:, None]
    expected = np.zeros(counts.shape[1])  # a misspelling counts before it was ever seen, unless clean texts have it
    expected[1::2] = 0.1 * share[1, ::2]
    least = 0.5 / max(1, int((y == 0).sum()))
    model.weights = np.maximum(np.log((share[1] + expected + 1e-9) / (share[0] + least)) - 1, 0)
    x = model.evidence(texts)
    slope, offset = 1.0, 0.0
    for _ in range(3000):
        wrong = 1 / (1 + np.exp(-(slope * x + offset))) - y
        slope -= 0.5 * (float((wrong * x).mean()) + 1e-3 * slope)
        offset -= 0.5 * float(wrong.mean())
    model.slope, model.offset = slope, offset
    return model


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 2000, width: int = 4000) -> ToxicityModel:
    """Fit a model to the documents that `labels.toxic` marks.

    It learns from about `per_class` texts of each label, a stretch of `width` characters of each.
    Without labelled documents it knows no terms, and no text counts as toxic.
    """
    rows = labelled_texts(docs, labels, "toxic", per_class, width)
    if not rows:
        return ToxicityModel(build_automaton([]), np.zeros(0), 1.0, -30.0)
    return train_toxicity([t for t, _ in rows], [y for _, y in rows])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that a text is toxic, to every row.

    Only `text` is read, all of it. A NULL or empty text has no hit and gets the score of a text
    without hits. A column named `score` is replaced; rows, repeated ones too, are all kept.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(model.scores(batch.fill_null("").to_pylist()), pa.float64())

    return docs.withColumn("score", score("text"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from labelled documents that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = learn_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )

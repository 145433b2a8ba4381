import re
from collections import Counter, defaultdict

import numpy as np

from tests.llm.conftest import ODD, made_text
from tillsight.llm import divergence


def plain_divergence(rows, least_docs, most_terms):
    """The same report by plain counting."""
    groups, kept, out = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups[lang or "", source or ""].update(words)
        kept[lang or ""].update(set(words))
    for (lang, source), own in groups.items():
        terms = [t for t, n in kept[lang].items() if n >= least_docs]
        whole = sum((c for (x, _), c in groups.items() if x == lang), Counter())
        total = lambda c: sum(c[t] for t in terms) + 5 * len(terms)
        price = lambda c, t: 1 + 10**9 * (c[t] + 5) // total(c)
        pairs = [(sum(abs(price(own, t) - price(c, t)) for t in terms), s) for (x, s), c in groups.items() if x == lang and s != source]
        found = [(price(own, t) - price(whole, t), t) for t in terms if own[t] and price(own, t) > price(whole, t)]
        for part, items, most in (("pair", pairs, None), ("term", found, most_terms)):
            ranked = sorted(items, key=lambda v: (-v[0], v[1].encode()))[:most]
            out |= {(lang, source, part, item, value, k) for k, (value, item) in enumerate(ranked, 1)}
    return out


def test_report_equals_plain_counting(spark, monkeypatch):
    rows = [(made_text(k, 30 + k) + " É é Straße", ("en", "de", None)[k % 3], f"s{k % 5 % 4}") for k in range(60)]
    rows += [(t, "en", s) for t in ODD for s in ("s1", None, "only odd")] + [("alone", "xx", "a"), ("", "xx", "b"), ("A b!c_D", "en", "s1")] * 2
    docs = spark.createDataFrame([(*r, 0, "x") for r in rows], "text string, lang string, source string, value int, term string")
    want = plain_divergence(rows, 3, 4)
    for size in (divergence.SLICE_TERMS, 7):  # the vocabulary in one slice, and in many
        monkeypatch.setattr(divergence, "SLICE_TERMS", size)
        found = [tuple(r) for r in divergence.source_divergence(docs, 3, 4).collect()]
        assert len(found) == len(want) and set(found) == want
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_gallop_finds_the_places_of_a_search():
    rng = np.random.default_rng(1)
    for share in (0.001, 0.2, 0.99, 1):
        ids, other = (np.flatnonzero(rng.random(5000) < s) for s in (0.1, share))
        if len(other):
            assert (divergence.gallop(ids, other) == np.searchsorted(other, ids)).all()


def test_prices_stay_exact_for_large_counts():
    times, total = 3 * 10**14 + 7, 9 * 10**14 + 11
    assert divergence.prices(times, total) == 1 + 10**9 * (times + 5) // total

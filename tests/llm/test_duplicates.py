import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.conftest import ODD, made_text
from tillsight.llm import components, contamination, fingerprints, licenses, sharding, simhash, text_arrays


def test_simhash_follows_its_definition(spark, texts):
    rows = [*ODD[:6], "One two THREE four", "É é x", *(made_text(k) for k in range(5)), made_text(1, 700)]
    found = [r.simhash for r in simhash.add_simhash(texts(rows)).orderBy("doc_id").collect()]
    for text, got in zip(rows, found, strict=True):
        words = (text or "").encode().lower().split()
        runs = [b" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
        codes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        assert got & (1 << 64) - 1 == sum(1 << b for b in range(64) if 2 * sum(c >> b & 1 for c in codes) > len(codes))


def test_text_runs_are_bounded_by_bytes():
    texts = ["é" * 3, None, "ab", "x" * 50, "", "c", "d", "e", "f"]
    runs = list(text_arrays.text_runs(pa.array(["cut off", *texts])[1:], limit=8, most=4))
    assert runs == [["ééé", "", "ab"], ["x" * 50], ["", "c", "d", "e"], ["f"]]
    assert list(text_arrays.text_runs(pa.array([], pa.string()))) == []


def test_close_pairs_miss_none(spark):
    rng = random.Random(1)
    codes = {rng.getrandbits(64) for _ in range(150)}
    centre = rng.getrandbits(64)
    codes |= {centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(150)}
    codes = sorted(codes)
    rows = spark.createDataFrame([(k, simhash.signed(c)) for k, c in enumerate(codes)], "node long, simhash long")
    want = {(i, j) for i, a in enumerate(codes) for j, b in enumerate(codes) if i < j and (a ^ b).bit_count() <= 2}
    for full in (1000, 20):  # with whole buckets, and with buckets that are split further
        assert {(r.a, r.b) for r in simhash.close_pairs(rows, 2, full).collect()} == want


def test_components_of_chains_and_stars(spark):
    edges = [(k + 1, k) for k in range(20, 45)] + [(100, k) for k in range(101, 140)] + [(7, 7), (100, 101)]
    found = {r.a: r.b for r in components.smallest_reachable(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: 20 for k in range(21, 46)} | {k: 100 for k in range(101, 140)}


def test_one_of_each_group_stays(spark, texts):
    base = made_text(3, 400)
    rows = [base, made_text(4, 400), base, None, "", base + " more"]
    kept = simhash.drop_near_copies(texts(rows))
    assert sorted(r.doc_id for r in kept.collect())[:2] == [0, 1] and 2 not in {r.doc_id for r in kept.collect()}
    assert {3, 4} & {r.doc_id for r in kept.collect()} == {3}
    assert simhash.drop_near_copies(texts([])).count() == 0


def plain_passages(rows, items, size=5, least=0.8):
    """(doc_id, item_id) -> best similarity over all windows of the item's size, by counting shingles."""
    runs = lambda t: [tuple(w[k : k + size]) for w in [t.lower().split()] for k in range(max(len(w) - size + 1, min(len(w), 1)))]
    found = {}
    for i, text in items:
        item = Counter(runs(text))
        for d, doc in enumerate(rows):
            own, length = runs(doc), item.total()
            for start in range(max(len(own) - length, 0) + 1):
                window = Counter(own[start : start + length])
                like = (window & item).total() / max((window | item).total(), 1)
                if like >= least:
                    found[d, i] = max(found.get((d, i), 0), like)
    return found


def test_passages_equal_a_search_of_all_windows(spark, texts):
    rng, items = random.Random(8), [(k, made_text(k + 10, 40 + 9 * k)) for k in range(6)]
    rows = []
    for _, text in items:
        words = text.split()
        half = len(words) // 2
        swapped = " ".join(words[half:] + words[:half])
        changed = " ".join("new" if rng.random() < 0.02 else w for w in words)
        rows += [f"{made_text(rng.random(), 30)} {x} {made_text(rng.random(), 9)}" for x in (text, swapped, changed, " ".join(words[:half]))]
        rows += [" ".join(words[: int(0.9 * len(words))]), f"{text} {text} {swapped}"]
    want = plain_passages(rows, items)
    found = contamination.find_contamination(texts(rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): round(r.similarity, 9) for r in found} == {k: round(v, 9) for k, v in want.items()}
    assert {(6 * k + 1, k) for k in range(1, 6)} <= set(want)  # swapped halves are among them


def test_a_repeated_id_keeps_one_text(spark):
    base, other = made_text(3, 400), made_text(4, 400)
    docs = spark.createDataFrame([(1, base), (5, base), (5, other), (6, other + " more")], "doc_id long, text string")
    assert sorted(r.doc_id for r in simhash.drop_near_copies(docs).collect()) == [1, 5]


def test_benchmark_passages_are_found(spark, texts):
    items = [(k, made_text(k + 10, 60)) for k in range(5)] + [(90, None), (91, "")]
    items = spark.createDataFrame(items, "item_id long, text string")
    words = made_text(11, 60).split()
    words[20] = "changed"
    rows = [
        "Before. " + made_text(10, 60).upper() + " after", made_text(50, 200), " ".join(words) + " tail",
        " ".join(made_text(12, 60).split()[:30]), *ODD,
    ]
    found = {(r.doc_id, r.item_id): r for r in contamination.find_contamination(texts(rows), items).collect()}
    assert set(found) == {(0, 0), (2, 1)}
    assert found[0, 0].similarity == 1 and found[0, 0].first_word == 1 and found[2, 1].similarity < 1
    assert contamination.drop_contaminated(texts(rows), items).count() == len(rows) - 2
    assert contamination.find_contamination(texts([]), items).count() == 0


def test_shards_are_even_and_move_little(spark, texts):
    rows = spark.range(4000).withColumnRenamed("id", "doc_id")
    before = {r.doc_id: r for r in sharding.assign_shards(rows, 8).collect()}
    after = {r.doc_id: r for r in sharding.assign_shards(rows, 9).collect()}
    for shard in range(8):
        assert sorted(r.slot for r in before.values() if r.shard == shard) == list(range(500))
    sizes = np.bincount([r.shard for r in after.values()])
    assert len(after) == 4000 and sizes.max() - sizes.min() <= 1
    assert np.mean([before[k].shard != after[k].shard for k in before]) < 0.35
    repeated = spark.createDataFrame([(None,)] * 5 + [(1,)] * 6, "doc_id long")
    assert sharding.assign_shards(repeated, 4).count() == 11
    assert sharding.assign_shards(repeated.limit(0), 4).count() == 0
    clashing = sharding.assign_shards(texts(["a", "b"], "doc_id long, _first string, cell string, slot int"), 2)
    assert clashing.columns == ["doc_id", "_first", "cell", "shard", "slot"] and {r.cell for r in clashing.collect()} == {"kept"}


def test_fingerprints_of_copies_and_edits(spark, texts):
    rows = [made_text(k, 150) for k in range(30)] + [made_text(0, 150), None, ""]
    docs = texts(rows)
    lexicon = fingerprints.learn_lexicon(docs, (0.0, 0.9))
    prints = [r.fingerprint for r in fingerprints.fingerprint_documents(docs, lexicon).orderBy("doc_id").collect()]
    assert prints[0] == prints[30] and prints[31] == prints[32] and prints[0] != prints[1]
    found = {r.doc_id: r for r in fingerprints.compare_with_edits(docs, lexicon).collect()}
    assert sorted(found) == list(range(33)) and [found[k].fingerprint for k in range(33)] == prints
    assert found[31].near_next == 1 and found[32].n_chars == 0 and found[32].near_edited == 1
    assert fingerprints.compare_with_edits(texts([]), lexicon).count() == 0


@pytest.mark.parametrize("rows_in_range", [2048, 7])
def test_next_document_is_found_whatever_the_ids(spark, monkeypatch, rows_in_range):
    monkeypatch.setattr(fingerprints.range_heads, "__defaults__", (rows_in_range, 100_000))
    rng = random.Random(7)
    ids = sorted({rng.choice([rng.getrandbits(63), -rng.getrandbits(40), rng.randrange(500)]) for _ in range(90)})
    rows = [(k, made_text(k, 12)) for k in ids]
    lexicon = np.zeros(0, np.uint64)
    found = fingerprints.compare_with_edits(spark.createDataFrame(rng.sample(rows, len(rows)), "doc_id long, text string"), lexicon)
    want = {}
    for (k, text), (_, after) in zip(rows, rows[1:] + rows[:1], strict=True):
        half = len(text) // 2
        want[k] = hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest()
    assert {r.doc_id: r.edited_sha256 for r in found.collect()} == want


def test_rare_terms_stay_out_beside_common_ones(spark, texts):
    names = [f"w{k}" for k in range(3000)]
    data = np.frombuffer(" ".join(names).encode(), np.uint8)
    hashes = fingerprints.distinct_terms(data, np.array([0, len(data)]))[1]
    alone = {n: fingerprints.distinct_terms(np.frombuffer(n.encode(), np.uint8), np.array([0, len(n)]))[1][0] for n in names}
    cell = {}
    pair = next((cell[c], n) for n in names if (c := int(fingerprints.cells(np.array([alone[n]]))[0])) in cell or cell.update({c: n}))
    assert np.isin([alone[n] for n in pair], hashes).all()
    docs = texts([f"{pair[0]} x{k}" for k in range(4)] + [pair[1]] + [f"y{k}" for k in range(15)])
    assert fingerprints.learn_lexicon(docs, (0.2, 0.5)).tolist() == [alone[pair[0]]]


def test_license_notices(spark, texts):
    filler = made_text(5, 300)
    rows = [f"{filler}\n{text}\n{filler}" for _, text in licenses.NOTICES] + [filler, *ODD]
    found = licenses.find_licenses(texts(rows)).orderBy("doc_id").collect()
    for row, (name, _) in zip(found, licenses.NOTICES, strict=False):
        best = {x.license: x.containment for x in row.licenses}
        assert best.get(name) == 1
    assert all(not r.licenses for r in found[len(licenses.NOTICES) :])


def test_similar_license_notices_are_told_apart():
    filler = made_text(6, 80)
    notices = {
        "LGPL-3.0": "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "AGPL-3.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "GPL-2.0": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
        "GPL-3.0": dict(reversed(licenses.NOTICES[:6]))["GPL-3.0"],
        "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "CC0-1.0": "// SPDX-License-Identifier: CC0-1.0",
        "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "MIT": "# SPDX-License-Identifier: MIT",
    }
    groups = licenses.group_templates(licenses.NOTICES, 5, 0.8, 0.999)
    found = licenses.scan_texts(pa.array([f"{filler}\n{text}\n{filler}" for text in notices.values()]), groups, 0.8)
    assert [[x["license"] for x in row] for row in found] == [[name] for name in notices]
    both = licenses.scan_texts(pa.array([f"{notices['GPL-3.0']} {filler} {notices['LGPL-3.0']}"]), groups, 0.8)[0]
    assert [x["license"] for x in both] == ["GPL-3.0", "LGPL-3.0"]


def test_a_license_beside_a_similar_one_is_kept():
    notice, filler = next(t for name, t in licenses.NOTICES if name == "GPL-3.0" and "redistribute" in t), made_text(8, 90)
    lesser = notice.replace("GNU General", "GNU Lesser General")
    changed = notice.replace("free software", "the free software")
    groups = licenses.group_templates(licenses.NOTICES, 5, 0.8, 0.999)
    alone, both = licenses.scan_texts(pa.array([f"{filler} {changed}", f"{changed} {filler} {lesser} {filler}"]), groups, 0.8)
    assert [x["license"] for x in alone] == ["GPL-3.0"] and alone[0]["containment"] < 1
    assert [x["license"] for x in both] == ["GPL-3.0", "LGPL-3.0"]

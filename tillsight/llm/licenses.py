"""License notices in texts, found by MinHash over overlapping windows and checked by exact containment."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.text_arrays import WORDY, find_words, mix, pieces, shingle_hashes, word_hashes

#: Notices by which works commonly name their license, with SPDX identifiers.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("All rights reserved", "All rights reserved."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0 Universal."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software."),
    ("OFL-1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1."),
    ("EUPL-1.2", "Licensed under the EUPL, Version 1.2"),
    ("CDDL-1.0", "The contents of this file are subject to the terms of the Common Development and Distribution License"),
    ("Artistic-2.0", "Licensed under the Artistic License 2.0."),
    ("WTFPL", "Do What The Fuck You Want To Public License"),
]
#: Name in the notice, first part of the identifier, and versions of the GNU licenses.
GNU = [("", "GPL", "23"), ("Lesser ", "LGPL", ["2.1", "3"]), ("Affero ", "AGPL", "3")]
for kind, short, versions in GNU:
    for version in versions:
        name = f"{short}-{version if '.' in version else version + '.0'}"
        texts = [
            f"This work is licensed under the GNU {kind}General Public License, version {version}.",
            f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}General Public License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
            f"under the terms of the GNU {kind}General Public License version {version} as published by the Free Software Foundation",
        ]
        NOTICES += [(name, text) for text in texts if (name, text) not in NOTICES]
#: Conditions of the Creative Commons licenses, as written out and in short.
CONDITIONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
for short, words in CONDITIONS.items():
    for version, scope in (("4.0", "International"), ("3.0", "Unported"), ("2.0", "Generic")):
        texts = [f"This work is licensed under a Creative Commons {words} {version} {scope} License.", f"Licensed under CC {short} {version}."]
        NOTICES += [(f"CC-{short}-{version}", text) for text in texts if (f"CC-{short}-{version}", text) not in NOTICES]
#: Further licenses that are mostly named by their identifier.
TAGGED = [
    "MIT", "MIT-0", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "MPL-2.0", "MPL-1.1", "Unlicense", "PostgreSQL", "Python-2.0", "MS-PL",
    "NCSA", "AFL-3.0", "OSL-3.0", "X11", "Artistic-1.0", "MIT OR Apache-2.0", "Apache-2.0 OR MIT",
]
NOTICES += [
    (name, f"SPDX-License-Identifier: {name}")
    for name in sorted({*TAGGED, *(name for name, _ in NOTICES)} - {"BSD", "All rights reserved"})
]
FOUND = "array<struct<license string, containment double, first_word int, words int>>"


def bands_for(similarity: float, probability: float) -> int:
    """Number of one-row bands at which texts of a Jaccard similarity meet in some band with a probability."""
    return ceil(log(1 - probability) / log(1 - similarity))


def text_shingles(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for data, offsets in pieces(pc.utf8_lower(texts)):
        inside = WORDY[data]
        starts, ends, first = find_words(data, offsets, inside)
        yield shingle_hashes(word_hashes(data, starts, ends, inside), first, size)


@dataclass
class Template:
    license: str
    words: int
    shingles: np.ndarray


@dataclass
class TemplateGroup:
    """Templates of one shingle size and of more than block / 2 up to `block` shingles.

    `values` has each template's smallest hash in every band, `filters` marks the values' low bits.
    """

    size: int
    block: int
    templates: list[Template]
    values: np.ndarray
    filters: np.ndarray


def band_values(shingles: np.ndarray, band: int) -> np.ndarray:
    salt = mix(np.array([band + 1]))[0]
    return ((shingles ^ salt) * (salt | np.uint64(1))) >> np.uint64(16)


def group_templates(notices: list[tuple[str, str]], shingle: int, least: float, probability: float) -> list[TemplateGroup]:
    """Put templates of like size together, with their band values.

    A window has two blocks, so a text that holds the share `least` of a template's shingles has a
    similarity of least / 4 or more with it; the number of bands follows from that.
    """
    groups: dict[tuple[int, int], list[Template]] = {}
    for name, text in notices:
        data = np.frombuffer(text.lower().encode(), np.uint8)
        words = len(find_words(data, np.array([0, len(data)]), WORDY[data])[0])
        size = min(shingle, words)
        found = np.unique(next(text_shingles(pa.array([text]), size))[0])
        groups.setdefault((size, 1 << (len(found) - 1).bit_length()), []).append(Template(name, words, found))
    bands = bands_for(least / 4, probability)
    out = []
    for (size, block), templates in sorted(groups.items()):
        values = np.array([[band_values(t.shingles, b).min() for t in templates] for b in range(bands)])
        filters = np.zeros((bands, 1 << 16), bool)
        for b in range(bands):
            filters[b, values[b] & np.uint64(0xFFFF)] = True
        out.append(TemplateGroup(size, block, templates, values, filters))
    return out


def window_candidates(
    groups: list[TemplateGroup], shingles: np.ndarray, first: np.ndarray
) -> list[set[tuple[int, int, int]]]:
    """For each group (text, first shingle, template) of the windows that share a band value with a template.

    Windows of two blocks start at every block, so any run of up to `block` shingles lies within one.
    """
    found: list[set] = [set() for _ in groups]
    if not len(shingles):
        return found
    layouts = []
    for group in groups:
        blocks = -(-np.diff(first) // group.block)
        owner = np.repeat(np.arange(len(blocks)), blocks)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        layouts.append((owner, first[:-1][owner] + group.block * place, owner[1:] == owner[:-1]))
    for band in range(len(groups[0].values)):
        hashed = band_values(shingles, band)
        for group, (owner, starts, joined), hits in zip(groups, layouts, found, strict=True):
            least = np.minimum.reduceat(hashed, starts) if group.block > 1 else hashed
            least = np.append(np.where(joined, np.minimum(least[:-1], least[1:]), least[:-1]), least[-1])
            for at in np.flatnonzero(group.filters[band][least & np.uint64(0xFFFF)]):
                hits.update((int(owner[at]), int(starts[at]), int(t)) for t in np.flatnonzero(group.values[band] == least[at]))
    return found


def scan_texts(texts: pa.Array, groups: list[TemplateGroup], least: float) -> list[list[dict]]:
    """For each text, the best window of every license with at least the share `least` of a notice's shingles."""
    found: list[dict[tuple[str, int], dict]] = [{} for _ in range(len(texts))]
    for size in sorted({g.size for g in groups}):
        passed, alike = 0, [g for g in groups if g.size == size]
        for shingles, first in text_shingles(texts, size):
            for group, hits in zip(alike, window_candidates(alike, shingles, first), strict=True):
                for text, start, t in sorted(hits):
                    template = group.templates[t]
                    window = shingles[start : min(start + 2 * group.block, first[text + 1])]
                    share = float(np.isin(template.shingles, window).mean())
                    if share >= least:
                        at = int(start - first[text] + np.flatnonzero(np.isin(window, template.shingles))[0])
                        new = {"license": template.license, "containment": share, "first_word": at, "words": template.words}
                        held = found[passed + text].setdefault((template.license, at), new)
                        held.update(max(held, new, key=lambda x: (x["containment"], x["words"])))
            passed += len(first) - 1
    return [best_of_each(without_lookalikes(list(f.values()))) for f in found]


def without_lookalikes(notices: list[dict]) -> list[dict]:
    """Of notices that claim the same words, such as those of the GPL and the LGPL, keep the one that fits most words.

    Notices elsewhere in the text, of the same licenses too, stay.
    """
    reach = max((n["words"] for n in notices), default=1)
    kept: dict[int, list[dict]] = {}  # by stretch of the text, so that each is compared with its surroundings only
    for new in sorted(notices, key=lambda x: (-x["containment"] * x["words"], x["license"], x["first_word"])):
        a, b, at = new["first_word"], new["first_word"] + new["words"], new["first_word"] // reach
        around = (k for stretch in (at - 1, at, at + 1) for k in kept.get(stretch, []))
        if all(min(b, k["first_word"] + k["words"]) - max(a, k["first_word"]) <= new["words"] / 2 for k in around):
            kept.setdefault(at, []).append(new)
    return [n for stretch in kept.values() for n in stretch]


def best_of_each(notices: list[dict]) -> list[dict]:
    """The best-fitting notice of each license, the first of equals."""
    best: dict[str, dict] = {}
    for new in sorted(notices, key=lambda x: (x["license"], -x["containment"], x["first_word"])):
        best.setdefault(new["license"], new)
    return list(best.values())


def find_licenses(
    docs: DataFrame,
    notices: list[tuple[str, str]] | None = None,
    shingle: int = 5,
    least: float = 0.8,
    probability: float = 0.999,
) -> DataFrame:
    """Add `licenses`, the license notices that a text holds, to every row.

    Each has the share of the notice's word shingles found within one window, and where it begins.
    `probability` is the least chance to find a notice of which just the share `least` is there. A
    NULL or empty text has an empty list. A column named `licenses` is replaced; all rows are kept.
    """
    groups = group_templates(notices or NOTICES, shingle, least, probability)

    @F.arrow_udf(FOUND)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("license", pa.string()), ("containment", pa.float64()), ("first_word", pa.int32()), ("words", pa.int32())]))
        for batch in batches:
            yield pa.array(scan_texts(batch.fill_null(""), groups, least), kind)

    return docs.withColumn("licenses", scan("text"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document and license whose notice it holds."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return find_licenses(docs).select("doc_id", F.explode("licenses").alias("found")).select("doc_id", "found.*")

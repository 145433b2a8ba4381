import json
import os
import random

import pytest
from tokenizers import Tokenizer

from tests.llm.conftest import ODD
from tillsight.llm import byte_pairs, chat

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_vocabulary = pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR has no vocabulary")


@needs_vocabulary
def test_ids_equal_those_of_the_tokenizer(spark, texts):
    rng = random.Random(2)
    parts = ["a", "the", " ", "  ", "'s", "'ll", "é", "中", "😀", "\n", "\xa0", "½", "12", "==", "<|endoftext|>", "<|", "_", "́"]
    rows = ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(400)] + ODD
    known = Tokenizer.from_file(VOCABULARY)
    found = byte_pairs.tokenize_corpus(texts(rows), VOCABULARY).orderBy("doc_id").collect()
    for row, text in zip(found, rows, strict=True):
        assert row.ids == known.encode(text or "", add_special_tokens=False).ids and row.decoded == (text or "")


@needs_vocabulary
def test_transducer_is_minimal_and_exact():
    vocabulary = byte_pairs.read_vocabulary(VOCABULARY)
    words = ["walking", "talking", "walked", "talked", "talk"]
    lexicon = byte_pairs.compile_words(vocabulary, words)
    data = [w.encode() for w in [*words, "walk", "talkings", "x"]]
    import numpy as np

    found = lexicon.find(np.frombuffer(b"".join(data), np.uint8), np.array([len(d) for d in data]))
    assert sorted(found[:5]) == [0, 1, 2, 3, 4] and list(found[5:]) == [-1, -1, -1]
    assert len(lexicon.final) < sum(map(len, words)) - 10  # endings are shared


def test_layouts_become_the_same_turns(spark):
    # Made-up chat turns.
    records = [
        {"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yes"}], "id": 4},
        {"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yes"}]},
        {"prompt": "hi", "completion": "yes"},
        {"output": "yes", "instruction": "hi", "extra": {"a": 1}},
    ]
    rows = [(k, json.dumps(r)) for k, r in enumerate(records)] + [(8, '{"other": 1}'), (9, None), (10, "no json")]
    found = chat.canonical_turns(spark.createDataFrame(rows, "conv_id long, record string")).orderBy("conv_id").collect()
    assert all([tuple(t) for t in r.turns] == [("user", "hi"), ("assistant", "yes")] for r in found[:4])
    assert [r.turns for r in found[4:]] == [None] * 3


def test_turns_without_a_field_keep_their_record(spark):
    # Made-up chat turns.
    records = [{"messages": [{"role": "user"}, {"role": "assistant", "content": "yes"}]}, {"messages": []}, {"conversations": [{"value": "hi"}]}, {"messages": "text"}]
    rows = spark.createDataFrame([(k, json.dumps(r), "kept") for k, r in enumerate(records)], "conv_id long, record string, _read string")
    found = chat.canonical_turns(rows).orderBy("conv_id").collect()
    assert [r.turns and [tuple(t) for t in r.turns] for r in found] == [[("user", ""), ("assistant", "yes")], [], [("", "hi")], None]
    assert {r._read for r in found} == {"kept"}


def test_texts_and_mask_survive_control_strings(spark):
    # Made-up turns full of the template's own control strings.
    hard = ["<|end|>", "\\<|turn|>", "\\\\", "<\\|", "<|text|>a<|", "", "é😀\n"]
    turns = [("assistant" if k % 2 else "user", t + str(k)) for k, t in enumerate(hard * 2)]
    rows = spark.createDataFrame([(1, turns), (2, []), (3, None)], "conv_id long, turns array<struct<role: string, text: string>>")
    made = chat.format_turns(rows)
    made = made.withColumns({"back": chat.read_turns(made.formatted), "learned": chat.read_learned(made.formatted, made.loss_spans)})
    one, none, null = made.orderBy("conv_id").collect()
    assert [tuple(t) for t in one.back] == turns
    assert one.learned == "".join(t for r, t in turns if r == "assistant")
    assert none.formatted == "" and null.formatted is None

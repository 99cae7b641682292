import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from lakeshore.llm.packing import Encoder, _slots, default_tokenizer, pack_documents, packing_patterns


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(default_tokenizer())
    found.encode_special_tokens = True
    return found


TEXTS = ["", " ", "one", "a  b", "a   b", "line\n next", "tab\tx \ty", "it's fine. 12 x34!! $$$", "ñandú école ß ŉ", "Привет мир",
         "漢字 と かな 한글", "<|endoftext|> end", "trailing ", "trailing\n", "\n\nlead", "a\u00a0 b \u2009c", "x" * 500, "👍🏽 ok 👍",
         "can't  won't\r\n ok", "\x1c a \x85 b"]


def test_words_give_the_ids_of_whole_texts(tokenizer):
    rng = random.Random(1)
    texts = TEXTS + ["".join(rng.choices(list(" \n\ta1é.,'s漢"), k=60)) for _ in range(300)]
    encoder = Encoder(default_tokenizer())
    for text in texts * 2:
        assert np.frombuffer(encoder.encode(text), np.uint32).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_every_token_has_one_place(spark, tokenizer):
    rng = random.Random(2)
    texts = TEXTS + [None] + [" ".join(rng.choices(["the", "of", "lake", "shore,"], k=rng.randint(1, 150))) for _ in range(200)]
    rows = [(i, t, 7) for i, t in enumerate(texts)] + [(3, texts[3], 7), (None, "no id", 7)]
    packed = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(4), capacity=64).collect()
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t, _ in rows}
    for doc in ids:
        own = sorted((r for r in packed if r["doc_id"] == doc), key=lambda r: r["start"])
        own = own[::2] if doc == 3 else own
        assert [x for r in own for x in r["ids"]] == ids[doc]
        assert [r["start"] for r in own] == list(np.cumsum([0] + [r["length"] for r in own[:-1]]))
        assert all(r["doc_tokens"] == len(ids[doc]) and r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
                   for r in own)
    sequences = {}
    for r in packed:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for content in sequences.values():
        end = 0
        for offset, length in sorted(content):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= 1.05 * sum(r["length"] for r in packed) / 64 + 1


def test_patterns_use_every_length_once():
    rng = random.Random(4)
    histogram = Counter(rng.choices(range(1, 2049), k=20_000)) + Counter({1: 9000})
    patterns = packing_patterns(histogram, 2048)
    used = Counter()
    for content, packs in patterns:
        assert sum(content) <= 2048
        for length in content:
            used[length] += packs
    assert used == histogram
    assert sum(p for _, p in patterns) * 2048 < 1.01 * sum(k * n for k, n in histogram.items())
    by_length = {}
    for length, first, last, _, _ in _slots(patterns):
        by_length.setdefault(length, []).append((first, last))
    for length, ranges in by_length.items():
        assert sorted(r for a, b in ranges for r in range(a, b + 1)) == list(range(histogram[length]))


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0

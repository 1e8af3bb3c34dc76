import os
import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pricetrail.llm.packing import first_fit_decreasing, pack, token_bytes

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
TOKENIZER = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("ab 1\n\t.'é中 <|")) | st.characters(codec="utf-8"), max_size=40))
def test_ids_are_those_of_the_whole_text(text):
    for one in (text, f"{text}<|endoftext|> {text}"):
        ids = np.frombuffer(token_bytes(RANKS).of(one), dtype="<u4").tolist()
        assert ids == TOKENIZER.encode(one, add_special_tokens=False).ids


def test_first_fit_decreasing_is_what_a_plain_search_finds():
    lengths = np.random.default_rng(1).integers(1, 101, 500)
    bins, offsets = first_fit_decreasing(lengths, 100)
    free: list[int] = []
    for i in np.argsort(-lengths, kind="stable"):
        at = next((b for b, room in enumerate(free) if room >= lengths[i]), len(free))
        free += [100] * (at == len(free))
        assert (bins[i], offsets[i]) == (at, 100 - free[at])
        free[at] -= lengths[i]


def test_every_token_is_packed_once(spark):
    texts = [None, "", "a b", "same text", "same text", "long words here " * 2000] + [f"text {i} " * (i % 60) for i in range(600)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, sequence_id string, start int")
    rows = pack(docs, RANKS, group_documents=200).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in enumerate(texts):
        ids = np.array([*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        at = 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    assert sum(r.length for r in rows) > 0.93 * 1024 * len(sequences)
    assert pack(docs.limit(0), RANKS).count() == 0


def test_very_long_white_space():
    text = "a" + " " * 1_200_000 + "b"
    assert np.frombuffer(token_bytes(RANKS).of(text), dtype="<u4").tolist() == TOKENIZER.encode(text, add_special_tokens=False).ids

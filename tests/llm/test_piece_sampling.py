import itertools
import os
from collections import Counter

import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from pricetrail.llm.piece_sampling import piece_lattice, sampled_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("abc \n\0▁é中")) | st.characters(codec="utf-8"), max_size=60), max_size=4))
def test_any_text_decodes_to_itself(texts):
    lattice = piece_lattice(MODEL, 1.0)
    assert [lattice.decode(ids.tolist()) for ids in lattice.encode(texts, range(len(texts)))] == texts


def test_segmentations_are_drawn_with_their_share():
    lattice, word = piece_lattice(MODEL, 0.3), "there"
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    weights = {}
    for cuts in itertools.product((0, 1), repeat=len(word) - 1):
        pieces = "".join(c + "|" * cut for c, cut in zip(word, (*cuts, 0), strict=True)).split("|")
        ids = [model.piece_to_id(p) for p in pieces]
        if model.unk_id() not in ids:
            weight = 1.0
            for i in ids:
                weight *= (10 - model.get_score(i)) ** -0.3
            weights[tuple(ids)] = weight
    drawn = Counter(tuple(ids.tolist()) for ids in lattice.encode([word] * 20000, range(20000)))
    assert set(drawn) <= set(weights)
    total = sum(weights.values())
    assert all(abs(drawn[ids] / 20000 - weight / total) < 0.015 for ids, weight in weights.items())


def ways_through(lattice, text):
    """Every segmentation of ``text`` with its weight."""
    pieces = {lattice.bytes_of[i].decode(): (i, w) for i, w in zip(lattice.ids.tolist(), lattice.weights.tolist(), strict=True)}
    found = {0: [((), 1.0)]}
    for end in range(1, len(text) + 1):
        found[end] = [
            ((*ids, pieces[text[begin:end]][0]), weight * pieces[text[begin:end]][1])
            for begin in range(end) if text[begin:end] in pieces for ids, weight in found[begin]
        ]
    return dict(found[len(text)])


def test_long_words_and_indents_are_drawn_whole():
    lattice = piece_lattice(MODEL, 4.0)  # sharp, so that few of the many ways are likely
    for text in ("internationalisations", "    return"):
        ways = ways_through(lattice, text)
        total = sum(ways.values())
        drawn = Counter(tuple(ids.tolist()) for ids in lattice.encode([text] * 10000, range(10000)))
        assert set(drawn) <= set(ways)
        for ids in sorted(ways, key=ways.get)[-20:]:
            assert abs(drawn[ids] / 10000 - ways[ids] / total) < 0.02
    across = [ids for ids in lattice.encode(["internationalisations"] * 500, range(500)) if 16 not in itertools.accumulate(len(lattice.bytes_of[i]) for i in ids)]
    assert across  # pieces lie across the sixteenth letter


def test_very_long_word():
    lattice, text = piece_lattice(MODEL, 1.0), "abcdefghij" * 3000
    (ids,) = lattice.encode([text], [1])
    assert lattice.decode(ids.tolist()) == text and len(ids) < len(text)


def test_rows_are_segmented_alike_wherever_they_run(spark):
    texts = ["The same words, again and again. " * 40, "x" * 5000, None, "", "  two  spaces \n", "The same words, again and again. " * 40]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, piece_ids string")
    one = {r.doc_id: r for r in sampled_pieces(docs.repartition(1), MODEL).collect()}
    other = {r.doc_id: r for r in sampled_pieces(docs.repartition(5), MODEL, rows_at_once=1).collect()}
    assert one == other and all(r.lossless for r in one.values())
    assert one[0].piece_ids != one[5].piece_ids  # another key, another draw
    seeded = {r.doc_id: r.piece_ids for r in sampled_pieces(docs, MODEL, seed=1).collect()}
    assert seeded[0] != one[0].piece_ids
    assert sampled_pieces(docs.limit(0), MODEL).count() == 0

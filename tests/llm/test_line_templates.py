import random

from hypothesis import given, settings
from hypothesis import strategies as st

from pricetrail.llm.line_templates import Templates, document_lines, drop_recurring_lines, recurring_lines


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


def test_recurring_templates_go_and_other_lines_stay(spark, tmp_path):
    rng = random.Random(8)
    passage = words(rng, 60)
    other = words(rng, 60).replace(" ", "\u00a0", 3).replace(" ", "\t", 1)  # a no-break space separates no words
    own = {i: [words(rng, rng.randint(1, 80)) for _ in range(4)] for i in range(60)}
    docs = {}
    for i, lines in own.items():
        more = [f"Served at {i}:{i:02d} by host h{i} in {i * 7} ms with no errors today"]
        if i in (20, 21):
            more.append(passage)
        if i in (50, 51):
            more.append(other)
        if i in (30, 40):
            more.append(words(random.Random(1), 10))  # short, in two documents only
        docs[i] = "\n".join([lines[0], *more, *lines[1:], ""])
    docs |= {60: None, 61: "", 62: "\n\n", 63: passage}
    spark.createDataFrame([(i, t, "x") for i, t in docs.items()], "doc_id long, text string, _lines string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in document_lines(spark, str(tmp_path)).collect()}
    for i, text in docs.items():
        lines = text.split("\n") if text is not None else []
        kept = [x for x in lines if not (x.startswith("Served") and i > 0) and not (x == passage and i > 20) and not (x == other and i > 50)]
        assert found[i].text == (None if text is None else "\n".join(kept)), i
        assert found[i].dropped_lines == len(lines) - len(kept)


def test_passages_broken_into_lines_go_whole(spark):
    rng = random.Random(4)
    lines = [words(rng, 12) for _ in range(5)] + ["The end"]
    short = [words(rng, 12) for _ in range(3)]  # 36 words in two documents are too few
    own = [words(rng, 9) for _ in range(12)]
    texts = {i: [own[i], "", *lines[:2], " ", *lines[2:], own[i + 6]] for i in (1, 2)}
    texts |= {3: [own[3], lines[1], own[9]], 4: [own[4], *short, own[10]], 5: [*short, own[5]]}
    docs = spark.createDataFrame([(i, "\n".join(x)) for i, x in texts.items()], "doc_id long, text string")
    found = {r.doc_id: r.text.split("\n") for r in drop_recurring_lines(spark, docs, "").collect()}
    assert found == texts | {2: [own[2], "", " ", own[8]]}


@given(st.lists(st.lists(st.tuples(st.integers(0, 3), st.booleans()), max_size=9), min_size=2, max_size=5), st.integers(4, 30))
@settings(max_examples=12, deadline=None)
def test_lines_to_drop_by_definition(spark, shape, least):
    """Compare with looking at every passage of every document."""
    kinds = ["a", "b c", "d e f", "g h i j k l m"]
    docs = [[kinds[kind] for kind, _ in doc] for doc in shape]
    places = {}
    for i, doc in enumerate(docs):
        for first in range(len(doc)):
            for end in range(first + 1, len(doc) + 1):
                places.setdefault(tuple(doc[first:end]), []).append((i, first))
    wanted = set()
    for passage, held in places.items():
        documents = len({i for i, _ in held})
        if documents >= 2 and documents * len(" ".join(passage).split()) >= least and len(" ".join(passage).split()) >= 2:
            wanted |= {(i, first + k) for i, first in held if (i, first) != min(held) for k in range(len(passage))}
    texts = ["\n".join(line + "\n" * blank for line, (_, blank) in zip(doc, x, strict=True)) for doc, x in zip(docs, shape, strict=True)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {tuple(row) for row in recurring_lines(frame, least, least_words=2).collect()} == wanted


def test_rows_of_numbers_match_only_equal_rows(spark):
    rng = random.Random(3)
    own = {i: " ".join(str(rng.randint(0, 999)) for _ in range(12)) for i in range(40)}
    docs = spark.createDataFrame([(i, f"{row}\n7 7 1 2 3 4 5 6 7 8 9 10") for i, row in own.items()], "doc_id long, text string")
    found = {r.doc_id: r.text for r in drop_recurring_lines(spark, docs, "").collect()}
    assert found == own | {0: f"{own[0]}\n7 7 1 2 3 4 5 6 7 8 9 10"}


def test_ordinary_short_lines_stay(spark):
    # Small programs and a notice made up for this test.
    code = "try:\n    step_{i}(x)\nexcept:\n    pass\nvalue_{i} = {i}\nreturn\nkeep_{i}(my_{i})"
    notice = "This file is shared with all partners under the usual terms of use"
    texts = {i: code.format(i="name" + "abcdefghijkl"[i // 10] + "abcdefghij"[i % 10]) + (f"\n{notice}" if i < 20 else "") for i in range(120)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.text for r in drop_recurring_lines(spark, docs, "").collect()}
    assert found == {i: text if i == 0 else text.removesuffix(f"\n{notice}") for i, text in texts.items()}


def test_stage_keeps_rows_and_columns(spark):
    docs = spark.createDataFrame(
        [(1, "a b\nc", None, 1, 5), (2, None, "x", None, None), (None, "a b\nc", None, 2, 6)], "doc_id long, text string, gone string, bits int, bucket int"
    )
    result = drop_recurring_lines(spark, docs, "")
    assert result.columns == docs.columns and sorted(result.collect(), key=str) == sorted(docs.collect(), key=str)
    assert drop_recurring_lines(spark, docs.limit(0), "").count() == 0


def test_lines_of_a_template_leave_its_other_places_open():
    templates = Templates()
    lines = ["user ann has logged in from home", "user bob has logged in from work", "one two three four five six seven"]
    assert [templates.add(line) for line in lines] == [0, 0, 1]
    assert templates.text(0) == "user <*> has logged in from <*>" and templates.text(1) == lines[2]


@given(st.integers(1, 12).flatmap(lambda n: st.lists(st.lists(st.sampled_from(["<*>", "a", "b", "c", "d"]), min_size=n, max_size=n), max_size=40)))
@settings(max_examples=300, deadline=None)
def test_lines_join_the_template_most_like_them(lines):
    """Compare with looking at every template."""
    templates, rows = Templates(), []
    for line in lines:
        alike = [sum(a == b != "<*>" for a, b in zip(row, line, strict=True)) for row in rows]
        fixed = [sum(word != "<*>" for word in row) for row in rows]
        fits = [i for i in range(len(rows)) if alike[i] >= 0.7 * fixed[i] and 2 * alike[i] >= len(line)]
        best = max(fits, key=lambda i: (alike[i], -i), default=len(rows))
        rows[best:best + 1] = [[a if a == b else "<*>" for a, b in zip(rows[best], line, strict=True)] if fits else line]
        assert templates.add(" ".join(line)) == best
        assert templates.text(best) == " ".join(rows[best])

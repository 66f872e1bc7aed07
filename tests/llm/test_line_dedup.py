from hypothesis import given
from hypothesis import strategies as st

import random

import pytest

from hopwatch.llm.line_dedup import patience_matches, remove_shared_lines

BLOCK = ["the first line of a block that is shared", "and a second one", "end"]


def cleaned(docs):
    return [(r["text"], r["n_removed"]) for r in remove_shared_lines(docs).orderBy("doc_id").collect()]


@given(st.lists(st.integers(0, 12), max_size=40), st.lists(st.integers(0, 12), max_size=40))
def test_alignments_are_in_order_and_equal(one, two):
    matches = patience_matches(one, two)
    assert all(one[i] == two[j] for i, j in matches)
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(matches, matches[1:], strict=False))


def test_blocks_go_from_the_later_document(documents):
    texts = ["\n".join(["alpha starts here", *BLOCK, "alpha ends"]), "\n".join(["beta", *BLOCK, "beta ends", "end"]),
             "\n".join(BLOCK), "short\nend", None, "", "alone in this text with many words\nalone in this text with many words"]
    assert cleaned(documents(texts)) == [(texts[0], 0), ("beta\nbeta ends\nend", 3), ("", 3), ("short\nend", 0),
                                         (None, 0), ("", 0), (texts[6], 0)]


def test_line_ends_and_indents_do_not_count(documents):
    texts = ["\n".join(BLOCK), "\r\n".join([*BLOCK, ""]), "\n".join(f"\t{x} \f" for x in BLOCK)]
    assert cleaned(documents(texts)) == [(texts[0], 0), ("", 3), ("", 3)]


def test_a_frequent_line_stays_once(documents):
    texts = [f"own text number {k}\na line that very many documents have in common" for k in range(300)]
    out = cleaned(documents(texts))
    assert out[0] == (texts[0], 0)
    assert out[1:] == [(f"own text number {k}", 1) for k in range(1, 300)]


def test_missing_ids_repeated_rows_and_no_rows(spark, documents):
    text = "a line that is long enough to count"
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (2, text)], "doc_id long, text string")
    assert cleaned(docs) == [(text, 0), (text, 0), (text, 0), ("", 1)]
    assert cleaned(documents([])) == []


def by_hand(texts, least_words):
    """Lines that go: those in a run of lines with enough words that an earlier text has too."""
    out, split = [], [[x.strip() for x in t.split("\n")] for t in texts]
    for k, lines in enumerate(split):
        gone = set()
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = lines[a:b]
                if sum(len(x.split()) for x in run) >= least_words and lines[a] and lines[b - 1] and any(
                        run == e[i:i + len(run)] for e in split[:k] for i in range(len(e))):
                    gone.update(range(a, b))
        out.append(len([i for i in gone if lines[i]]))
    return out


@pytest.mark.parametrize("seed", range(3))
def test_every_shared_block_goes_and_no_other(spark, documents, seed):
    rng = random.Random(seed)
    # Few different lines, so that they repeat within and across the texts, in every order.
    lines = ["one", "two words", "now three words", "here are four words", "this line has five words",
             "and this one has six words", "", "a  b", "x y z"] + [f"own {k}" for k in range(30)]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(40)]
    got = remove_shared_lines(documents(texts)).orderBy("doc_id").collect()
    left = [sum(bool(x.strip()) for x in t.split("\n")) for t in texts]
    kept = [sum(bool(x.strip()) for x in r.text.split("\n")) for r in got]
    assert [a - b for a, b in zip(left, kept, strict=True)] == by_hand(texts, 5)


@pytest.mark.parametrize("count", [8, 9, 40])
def test_blocks_in_another_order_go_from_any_number_of_documents(documents, count):
    a = [f"line {k} of the first block of lines" for k in range(4)]
    b = [f"line {k} of the other block of lines" for k in range(3)]
    got = remove_shared_lines(documents(["\n".join(a + b)] + ["\n".join(b + a)] * (count - 1))).orderBy("doc_id").collect()
    assert [r.n_removed for r in got] == [0] + [7] * (count - 1)


def test_columns_named_like_helpers_survive(spark):
    rows = [(1, "one two three four five", "a", "b", "c"), (2, "one two three four five", "d", "e", "f")]
    got = remove_shared_lines(spark.createDataFrame(rows, "doc_id int, text string, _id string, places string, lines string"))
    assert [tuple(r) for r in got.orderBy("doc_id").collect()] == [(*rows[0], 1, 0), (2, "", "d", "e", "f", 1, 1)]

import os
import random
import zlib

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hopwatch.llm.packing import WordIds, fill_bins, pack, token_pieces

ODD_TEXTS = ["Hello, world. It's fine!", "", None, "a.,b ...x;y", "café é.́   tab\tand\r\nlines", "I'd 12.5% <|endoftext|>,ok",
             "İstanbul ΣΣ. 你好。 \U0001f600!", "word " * 3000, "  \n\n  ", "Hello, world. It's fine!"]


@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_pieces_are_those_of_the_plain_tokenizer(documents, tokenizer_file):
    got = {}
    for r in token_pieces(documents(ODD_TEXTS), tokenizer_file, capacity=100).collect():
        got.setdefault(r.doc_id, {})[r.piece] = r
    plain = Tokenizer.from_file(tokenizer_file)
    for k, text in enumerate(ODD_TEXTS):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, at in enumerate(range(0, len(ids), 100)):
            r = got[k].pop(piece)
            want = b"".join(i.to_bytes(4, "little") for i in ids[at:at + 100])
            assert (r.start, r.length, bytes(r.ids)) == (at, len(want) // 4, want)
            assert zlib.crc32(want) == zlib.crc32(bytes(r.ids))
        assert not got[k]


def test_sequences_have_no_gaps_and_little_slack(spark):
    rng = random.Random(5)
    lengths = [min(2048, int(rng.lognormvariate(5.5, 1.2)) + 1) for _ in range(6000)] + [2048] * 900
    rows = [(k % 50, n, "kept") for k, n in enumerate(lengths)]
    out = pack(spark.createDataFrame(rows, "id long, length int, offset string").repartition(7)).collect()
    assert sorted((r.id, r.length) for r in out) == sorted(r[:2] for r in rows)
    bins = {}
    for r in out:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in bins.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(bins) == -(-sum(lengths) // 2048)


def test_lengths_that_fit_nowhere_stay_without_a_place(spark):
    rows = [(1, None), (2, 0), (3, 11), (4, 10), (5, 3), (6, -4)]
    out = {r.id: (r.sequence_id, r.offset) for r in pack(spark.createDataFrame(rows, "id int, length long"), 10).collect()}
    assert sorted(k for k, place in out.items() if None not in place) == [4, 5]
    assert pack(spark.createDataFrame([], "id int, length long"), 10).count() == 0


def test_each_combination_is_the_fullest():
    rng = random.Random(1)
    for _ in range(50):
        left = [0] + [rng.choice([0, 0, 1, 2, 5]) for _ in range(20)]
        for times, used in fill_bins(left, 20):
            longest = max(s for s, n in enumerate(left) if n)
            rest = [s for s, n in enumerate(left) for _ in range(n - (s == longest))]
            sums = {0}
            for s in rest:
                sums |= {x + s for x in sums}
            assert sum(s * n for s, n in used) == longest + max(x for x in sums if x <= 20 - longest)
            for s, n in used:
                left[s] -= times * n
        assert not any(left)


def test_words_of_one_normal_form_are_tokenized_once(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        known = WordIds(file.read())
    texts = ["Routers routers ROUTERS", "routers$$$ <|endoftext|> <|ENDOFTEXT|> a\tb ÉTÉ été ́x"]
    ids, sizes = known.encode(pa.array(texts))
    plain = [Tokenizer.from_file(tokenizer_file).encode(t, add_special_tokens=False).ids for t in texts]
    assert ids.tolist() == plain[0] + plain[1] and sizes.tolist() == [len(p) for p in plain]
    before = len(known._ends)
    known.encode(pa.array(["rOUTERS RoUtErS été"]))
    assert len(known._ends) == before

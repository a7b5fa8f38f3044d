"""Packing: exact round trip of the tokens, gapless sequences, few of them."""

import os
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from menuscope.llm.packing import LONG_RUN, RANKS_FILE, byte_bpe, cut_points, pack, plan_bins, token_ids

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, RANKS_FILE)


def test_tokens_come_back_whole(spark):
    texts = ["It's  a\n\n test.", None, "", "naïve Größe 123!! " * 60, "a <|endoftext|> b", "x", "x", "\t \n", "word " * 300]
    rows = [(i if i != 6 else 5, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, length string")
    packed = pack(docs, RANKS, capacity=64).collect()
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    want = Counter((i, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids) + (0,)) for i, t in rows)
    pieces, places = defaultdict(list), defaultdict(list)
    for r in packed:
        ids = tuple(int.from_bytes(r["ids"][k:k + 4], "little") for k in range(0, len(r["ids"]), 4))
        assert len(ids) == r["length"] and (r["piece"] == 0 or r["length"] == 64)
        pieces[r["doc_id"]].append((r["start"], ids))
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for i in {i for i, _ in rows} - {5}:
        assert (i, sum((x for _, x in sorted(pieces[i])), ())) in want
    assert [x for _, x in pieces[5]] == [x for (i, x) in want if i == 5] * 2
    for parts in places.values():
        ends = 0
        for offset, length in sorted(parts):
            assert offset == ends
            ends += length
        assert ends <= 64


def test_no_documents(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), RANKS).count() == 0


@pytest.mark.parametrize("counts", [{2048: 3, 1500: 7, 1000: 5, 700: 9, 600: 4, 300: 50, 7: 1000}, {683: 5}, {1: 1}, {}])
def test_plan_places_every_piece_once(counts):
    bins, placed = defaultdict(list), Counter()
    for length, first, last, first_bin, each, offset in plan_bins(counts):
        assert first == placed[length]
        placed[length] += last - first + 1
        for k in range(last - first + 1):
            bins[first_bin + k // each].append((offset + k % each * length, length))
    assert placed == Counter(counts)
    for parts in bins.values():
        ends = [a + b for a, b in sorted(parts)]
        assert [a for a, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048
        assert sum(3 * b > 2048 for _, b in parts) <= 2


def test_only_the_first_piece_is_short():
    assert cut_points(5, 4) == [0, 1] and cut_points(8, 4) == [0, 4] and cut_points(3, 4) == [0]


@pytest.mark.parametrize("text", ["{}x", "ab {}x  y", "x\x1c{}", "{}", "a{}\n\x1c b"])
@pytest.mark.parametrize("blank", [" ", "\n", " \t"])
def test_long_runs_of_blanks(text, blank):
    tokenizer = byte_bpe(RANKS)
    same = text.format(blank * LONG_RUN)
    assert token_ids(tokenizer, same) == tokenizer.encode(same, allowed_special="all")
    longer = text.format(blank * 2_000_000)  # more than the splitting pattern can take
    assert tokenizer.decode(token_ids(tokenizer, longer)) == longer

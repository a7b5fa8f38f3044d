"""Fill-in-the-middle examples against plain slicing of Python strings."""

import hashlib
import random

from menuscope.llm.infilling import LEAST, MOST, character_starts, chunks, fill_in_middle, infilling_examples, measure

ODD = ["", None, "a", "é", "plain <S> text", "🙂" * 3000, "a" * 20_000, "x<", "<<P", "a\x00b\n"]


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k:k + 8], 16) for k in (0, 8, 16, 24))
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return len(text), "plain", None, None, text
    if h4 % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_examples_equal_sliced_strings(spark, tmp_path):
    draw = random.Random(5)
    texts = ODD + ["".join(draw.choices("abc é🙂<PSM>\n", k=draw.randrange(9000))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)] + [(7, texts[7], "again")],
                                 "doc_id long, text string, output string")
    want = {i: expected(i, t) for i, t in enumerate(texts)}
    rows = fill_in_middle(docs).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"].decode()) == want[r["doc_id"]]
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    for r in infilling_examples(spark, str(tmp_path)).collect():
        assert (r["output_sha256"], r["restored_sha256"]) == (sha(want[r["doc_id"]][-1]), sha(texts[r["doc_id"]] or ""))
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_a_null_id_is_cut_too(spark):
    row = fill_in_middle(spark.createDataFrame([(None, "some text")], "doc_id long, text string")).first()
    assert row["doc_id"] is None and row["n"] == 9


def test_shared_passages_give_the_same_chunks():
    draw = random.Random(1)
    passage = "".join(draw.choices("abcdefgh ü", k=60_000)).encode()
    a, b = (list(chunks(f"{start} starts here. ".encode() * 30 + passage)) for start in ("one", "another text"))
    assert b"".join(b).endswith(passage) and all(LEAST <= len(x) <= MOST for x in a[:-1])
    assert len(set(a) & set(b)) > 0.8 * len(a)
    asked = []
    n, place = measure(passage, lambda chunk: asked.append(chunk) or character_starts(chunk))
    text = passage.decode()
    assert n == len(text) and b"".join(asked) == passage
    assert all(place(k) == len(text[:k].encode()) for k in range(0, n + 1, 997))

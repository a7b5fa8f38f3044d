"""Near-duplicate groups against a comparison of all pairs."""

import random

from menuscope.llm.near_duplicates import one_of_each_group, similar_groups


def brute_force(rows):
    sets, parent = {}, {i: i for i, _ in rows}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
    return {i: (len(s), root(i)) for i, s in sets.items()}


def made_up_texts():
    """Invented words: edited copies of a few bases, a shared passage, short and odd texts."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    passage, texts = [word() for _ in range(40)], []
    for size in (6, 30, 95, 110, 130, 400):
        base = [word() for _ in range(size)]
        for edits in range(12):
            copy = list(base)
            for _ in range(edits * size // 150 + edits % 2):
                copy[rng.randrange(size)] = word()
            texts.append(" ".join(copy))
        texts.append(" ".join(passage + base[:size // 3]))
    texts += [None, "", " \t\n", "One", "one", "a b c d e f", "A  b\tc d e f", "é É", "x " * 3000, "x " * 2999]
    return list(enumerate(texts))


def test_equals_all_pairs(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n_shingles int")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_groups(docs).collect()}
    want = brute_force(rows)
    assert got == want
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({c for _, c in want.values()})


def test_no_documents(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0

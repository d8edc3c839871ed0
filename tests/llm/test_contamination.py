import hashlib
import random
import re

from eventflow.llm import contamination as C

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    words, hit, found = plain_words(text), set(), set()
    for item_id, item in items:
        item = plain_words(item)
        size = min(len(item), 13)
        runs = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else set()
        for i in range(len(words) - size + 1 if size else 0):
            if tuple(words[i:i + size]) in runs:
                hit.update(range(i, i + size))
                found.add("" if item_id is None else str(item_id))
    return (len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(),
            bool(hit) and 20 * len(hit) >= len(words))


def test_same_as_plain_search(spark, tmp_path):
    rng = random.Random(2)
    vocabulary = ["a", "B", "c3", "É", "é", "word", "ÀB", "z"]
    make = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, k=n))
    items = [(i, make(rng.randint(14, 30))) for i in range(12)]
    items += [(20, "one two three"), (21, ""), (22, None), (None, make(15)), (3, items[3][1]), (24, items[4][1]), (25, "k é É")]
    texts = [None, "", "!?", "One, TWO three", "one two", "K É É", "filler " * 30_000 + items[0][1]]
    for _ in range(120):
        item = rng.choice(items)[1] or ""
        cut = item[rng.randint(0, 10):rng.randint(20, 200)]
        texts.append(f"{make(rng.randint(0, 150))} {cut.upper() if rng.random() < .2 else cut} {make(5)}")
    texts += texts[-5:]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = C.document_contamination(spark, str(tmp_path)).collect()
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in rows}
    want = {i: expected(t, items) for i, t in enumerate(texts)}
    assert got == want and len(rows) == len(texts)
    kept = {r.doc_id for r in C.drop_contaminated(spark, docs, str(tmp_path)).collect()}
    assert kept == {i for i, w in want.items() if not w[4]}


def test_words_whose_small_letters_depend_on_their_neighbours(spark, tmp_path):
    items = [(1, "ΟΔΟΣ.ΑΒ"), (2, "ΑΣ'Σ ΣΑΣ"), (3, " ".join(["ΟΔΟΣ.ΑΒ"] * 9)), (4, "İΣ:ΣK")]
    texts = [t for _, t in items] + ["ΟΔΟΣ ΑΒ", "x ΟΔΟΣ", "οδος.αβ", "ΑΣ Σ.ΣΑΣ.Σ"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in C.document_contamination(spark, str(tmp_path)).collect()}
    assert got == {i: expected(t, items) for i, t in enumerate(texts)}
    assert all(got[i][-1] for i in range(5))


def test_empty_benchmark(spark, tmp_path):
    spark.createDataFrame([(1, "a b")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert [tuple(r)[:4:2] for r in C.document_contamination(spark, str(tmp_path)).collect()] == [(1, 0)]

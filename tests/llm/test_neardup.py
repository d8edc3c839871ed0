import random
import re

from eventflow.llm import neardup as N


def plain_set(text):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def plain_components(texts):
    sets = {i: plain_set(t) for i, t in texts}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: (len(sets[i]), root(i)) for i in ids}


def test_same_components_as_all_pairs(spark):
    rng = random.Random(9)
    vocabulary = [f"w{i}É" for i in range(300)]
    passage = rng.choices(vocabulary, k=60)
    texts = [None, "", " \n", "One two", "one TWO", "one\x0btwo", "one two", "big " * 40_000]
    for _ in range(25):
        base = passage * rng.randint(0, 1) + rng.choices(vocabulary, k=rng.randint(5, 200))
        for _ in range(rng.randint(1, 8)):
            words = list(base)
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(rng.choice([" ", "\n"]).join(words))
    texts += texts[-20:]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, component_id int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in N.group_near_duplicates(df).collect()}
    assert got == plain_components(rows)
    kept = N.drop_near_duplicates(spark, df, "")
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, c) in got.items() if i == c}


def test_empty_table_and_rows_without_id(spark):
    schema = "doc_id long, text string"
    assert N.group_near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = N.drop_near_duplicates(spark, spark.createDataFrame([(None, "a b"), (None, "a b"), (4, "a b"), (7, "a b")], schema), "")
    assert sorted((r.doc_id or 0) for r in rows.collect()) == [0, 0, 4]

import random

import numpy as np
from pyspark.sql import functions as F

from nodeforge.llm import near_duplicates as nd
from nodeforge.llm.components import components
from nodeforge.llm.storage import stored


def words(n, seed):
    rng = random.Random(seed)
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def edited(base, share, seed):
    rng = random.Random(seed)
    return [f"e{rng.randrange(10**6)}" if rng.random() < share else w for w in base]


def shingles(text):
    w, out = (text or "").split(), {}
    runs = [tuple(w[i : i + 5]) for i in range(len(w) - 4)] or ([tuple(w)] if w else [])
    for k in runs:
        out[k] = out.get(k, 0) + 1
    return out


def jaccard(a, b):
    keys = a.keys() | b.keys()
    return sum(min(a.get(k, 0), b.get(k, 0)) for k in keys) / max(1, sum(max(a.get(k, 0), b.get(k, 0)) for k in keys))


def test_signatures_agree_as_often_as_texts_are_alike():
    base = words(400, 1)
    texts = [" ".join(edited(base, p, i)) for i, p in enumerate([0, 0.01, 0.03, 0.08, 0.2])]
    texts += ["a b c " * 300, "a b c " * 100]  # a weight of hundreds for few runs
    signed, sets = nd.signatures(texts), [shingles(t) for t in texts]
    for i in range(len(texts)):
        for j in range(i):
            assert abs((signed[i] == signed[j]).mean() - jaccard(sets[i], sets[j])) < 0.16


def brute_classes(texts, ids):
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            blank = not sets[i] and not sets[j]
            if blank or texts[i] == texts[j] or jaccard(sets[i], sets[j]) >= nd.SIMILARITY:
                a, b = sorted((find(i), find(j)), key=lambda k: ids[k])
                root[b] = a
    return {ids[i]: ids[find(i)] for i in range(len(texts))}


def test_classes_match_brute_force(docs, odd_texts):
    texts = [" ".join(words(150, 100 + i)) for i in range(15)]
    for seed in range(4):  # groups around a middle text, larger than a small bucket
        base = words(200, seed)
        texts += [" ".join(edited(base, 0.01, 1000 * seed + i)) for i in range(20)]
    texts += [texts[3]] * 5 + odd_texts
    ids = [7 * i for i in range(len(texts))]
    random.Random(0).shuffle(ids)
    table = docs(texts, ids)
    found = nd.duplicate_classes(table).toPandas()
    assert dict(zip(found.doc_id, found.class_id, strict=True)) == brute_classes(texts, ids)
    kept = nd.drop_near_duplicates(table)
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(found.class_id.unique())
    assert sorted(found[found["first"]].doc_id) == sorted(found.class_id.unique())


def test_twins_among_many_pages_of_one_template_are_found(docs):
    # made up: all pages share most runs, but only the two of a pair are similar enough
    template, texts = words(300, 9), []
    for i in range(150):
        pair = words(44, 10_000 + i // 2)
        texts.append(" ".join([*template, *pair, *(f"own{i}x{k}" for k in range(34))]))
    found = nd.duplicate_classes(docs(texts)).toPandas()
    want = brute_classes(texts, range(len(texts)))
    assert len(set(want.values())) == 75
    assert dict(zip(found.doc_id, found.class_id, strict=True)) == want


def test_links_missed_at_first_are_found_across_blocks(docs, monkeypatch):
    """A class with members outside its buckets' majority, cut into many blocks."""
    monkeypatch.setattr(nd, "BLOCK", 7)
    base = words(200, 1)
    table = docs([" ".join(edited(base, 0.012, i)) for i in range(40)])
    signed, labels = nd._classes(table)
    texts = nd._texts(table)
    nodes = stored(labels.join(signed.select("digest", "signature"), "digest").withColumn("node", F.col("doc_id")))
    coarse = nd._buckets(nodes, 1)
    want = brute_classes([r.text for r in table.orderBy("doc_id").collect()], range(40))
    # as if the first pass had left seven texts apart
    first = [(n, n if n < 7 else min(m for m in want if m >= 7 and want[m] == want[n])) for n in want]
    roots = table.sparkSession.createDataFrame(first, "node long, root long")
    found = nd._missed(coarse, roots, nodes, texts)
    joined = {r.node: r.root for r in components(roots.toDF("u", "v").union(found)).collect()}
    assert {n: joined.get(n, n) for n in want} == want


def test_repeated_rows_and_missing_ids_leave_one_row_each(docs):
    texts = ["one two three four five six"] * 3 + ["seven eight nine ten eleven twelve"] * 2 + ["alone"]
    table = docs(texts, [1, 1, 2, None, None, None])
    assert sorted(r.text for r in nd.drop_near_duplicates(table).collect()) == ["alone", "one two three four five six", "seven eight nine ten eleven twelve"]
    assert nd.duplicate_classes(table).count() == 6
    assert nd.drop_near_duplicates(table.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (300, 301), (301, 300)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 300: 300, 301: 300}


def test_runs_of_short_and_empty_texts():
    owner, runs, counts = nd.weighted_shingles(["", "a b", "a b", "a b c d e f", "x x x x x x x"])
    assert owner.tolist() == [1, 2, 3, 3, 4] and counts.tolist() == [1, 1, 1, 1, 3] and runs[0] == runs[1]
    assert np.isinf(nd.signatures([""])).all()

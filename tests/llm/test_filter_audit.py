import random
import re
from itertools import permutations

import numpy as np

from nodeforge.llm.filter_audit import AUDIT_SCHEMA, audit_filters, bit_counts


def brute_force(docs, labels):
    """Apply the filters one by one, in every order."""
    failed = {}
    for k, (doc_id, text, _) in enumerate(docs):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in docs),
        }
        failed[k] = {f for f, bad in tests.items() if bad}
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, bad in labels if bad == 1}
    rows = {}
    for part in {p or "" for *_, p in docs}:
        mine = [k for k, (*_, p) in enumerate(docs) if (p or "") == part]
        shares = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = list(mine)
            for step, name in enumerate(order, 1):
                gone = [k for k in left if name in failed[k]]
                left = [k for k in left if name not in failed[k]]
                shares[name] += len(gone)
                rows[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in failed[k] for k in mine) - len(gone),
                    sum(failed[k] == {name} for k in mine),
                    sum(docs[k][0] in good for k in gone), sum(docs[k][0] in toxic for k in gone),
                ]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(shares[order[step - 1]])
    return rows


def found(df):
    return {(r["part"], r["filter_order"], r["step"]): list(r[3:]) for r in df.collect()}


def made_up_text(rng):
    words = [rng.choice("abcdefghijklmnop") * rng.randint(1, 9) for _ in range(rng.choice([3, 49, 50, 51, 80]))]
    if rng.random() < 0.3:
        words = [w.upper() if rng.random() < 0.2 else w for w in words]
    if rng.random() < 0.3:
        words.append(rng.choice("#$%&*|"))
    return rng.choice([" ", "\n", "\x0b", " \t"]).join(words) + rng.choice(["", "é ß", " "])


def test_all_orders_equal_filters_applied_one_by_one(spark, docs):
    rng = random.Random(5)
    texts = [made_up_text(rng) for _ in range(150)]
    texts += rng.choices(texts, k=60) + [None, "", None, "A", "a b"]
    sources = [rng.choice(["x", "x", "x", "y", "", None]) for _ in texts]
    ids = [7 * k % 1009 for k in range(len(texts) - 2)] + [None, 7]  # one missing, one repeated
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 1009, 2)] + [(7, 0, 0), (7, 1, 1), (None, 1, 1)]
    result = audit_filters(docs(texts, ids, source=sources), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert result.columns == [c.split()[0] for c in AUDIT_SCHEMA.split(", ")]
    assert found(result) == brute_force(list(zip(ids, texts, sources, strict=True)), labels[:-1])


def test_no_documents_give_no_rows(spark, docs):
    labels = spark.createDataFrame([(1, 1, 1)], "doc_id long, quality int, toxic int")
    assert audit_filters(docs(["a"]).where("false"), labels).isEmpty()
    assert audit_filters(docs(["a"]), labels.where("false")).count() == 600


def test_bits_are_counted_for_any_number_of_words():
    rng = np.random.default_rng(1)
    for n in [*range(12), 1000]:
        words = rng.integers(0, 1 << 32, n, dtype=np.uint32)
        expected = [(words >> np.uint32(b) & np.uint32(1)).sum() for b in range(32)]
        assert bit_counts(words).tolist() == expected

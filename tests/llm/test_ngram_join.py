import random
import re

import numpy as np
import pytest

from nodeforge.llm import ngram_join
from nodeforge.llm.ngram_join import frequent_shingles, index_keys, shingle_components


def shingles(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()


def brute_force(ids, texts):
    """(doc_id, set size, component) by comparing all pairs."""
    sets = [shingles(t) for t in texts]
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 90 * len(a | b) and root[i] != root[j]:
                root = [root[j] if r == root[i] else r for r in root]
    least = {}
    for r, doc_id in zip(root, ids, strict=True):
        least[r] = min((x for x in (least.get(r), doc_id) if x is not None), default=None)
    return sorted(((i, len(s), least[r]) for i, s, r in zip(ids, sets, root, strict=True)), key=str)


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = rng.choice("abcdefgh") * 9
    return words


def made_up_texts(seed):
    """Groups of near copies at and around the limit, on texts of 8 to 400 words, some with a common passage."""
    rng = random.Random(seed)
    passage = [f"p{k}" for k in range(60)]
    texts = []
    for size in (8, 10, 11, 12, 13, 20, 33, 60, 130, 400):
        for common in (False, True):
            base = [f"{rng.choice('qrstuv')}{rng.randrange(10**6)}" for _ in range(size)]
            base = passage + base if common else base
            for _ in range(12):
                texts.append(" ".join(edited(rng, base, rng.randint(0, len(base) // 25 + 1))))
            texts.append(" ".join(base).upper())
    return texts


@pytest.mark.parametrize(("frequent", "block_bytes"), [(16, 1 << 25), (3, 1 << 25), (3, 20_000)])
def test_components_equal_those_of_all_pairs(spark, docs, frequent, block_bytes):
    texts = made_up_texts(frequent)
    ids = [(k * 37) % 1009 for k in range(len(texts))]
    found = shingle_components(docs(texts, ids), frequent, block_bytes)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(ids, texts)


def test_odd_texts_and_ids(spark, docs, odd_texts):
    texts = [*odd_texts, "A b C d", "word two", "WORD\x0btwo", "last", "last"]
    ids = [*range(10, 10 + len(texts) - 4), 10, None, None, None]
    found = sorted(map(tuple, shingle_components(docs(texts, ids)).collect()), key=str)
    assert found == brute_force(ids, texts)
    assert shingle_components(docs(["a"]).where("false")).isEmpty()


def test_shingles_of_the_same_words_in_another_order_differ():
    texts = ["a b c b a c", "b a c a b c", "a b", "b a", "a b c", "b a c", "c b a", "a", "a a a a a", "a a b a a"]
    sets = [set(s.tolist()) for s in ngram_join.shingle_sets(texts)]
    expected = [shingles(t) for t in texts]
    assert [len(s) for s in sets] == [len(s) for s in expected]
    for i in range(len(texts)):
        for j in range(i):
            assert len(sets[i] & sets[j]) == len(expected[i] & expected[j])


def test_linked_sets_always_share_a_key():
    """Whatever share of the shingles is frequent, and also where the sets lie in different size classes."""
    rng = np.random.default_rng(2)
    for size in [9, 10, 19, 20, 31, 32, 35, 64, 70, 128, 140, 1000, 1030] * 12:
        runs = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64))
        often = rng.random(1 << 10) < rng.choice([0, 0.5, 0.95, 1])
        lost = len(runs) // 10  # the most that a linked subset can lack
        other = np.sort(rng.permutation(runs)[lost:])
        keys = [set(index_keys(r, often[(r & np.uint64(1023)).astype(np.int64)]).tolist()) for r in (runs, other)]
        assert keys[0] & keys[1]
        assert len(keys[0]) < 4 * (size // 10 + 1) + 8


def test_frequent_shingles_are_counted_over_all_documents(spark, docs, monkeypatch):
    monkeypatch.setattr(ngram_join, "COUNTED", 50)
    texts = docs([f"common text here {k} x{k % 5} end here" for k in range(40)]).select("text")
    assert len(frequent_shingles(texts, 40)[1]) == 1
    _, marks, limit = frequent_shingles(texts, 2, 1)
    assert (len(marks), limit) == (1, 16)

import itertools
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from nodeforge.llm.packing import Shard, pack_sequences
from nodeforge.llm.tokens import tokenizer, vocabulary_path

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")


def test_words_give_the_ids_of_whole_texts(odd_texts):
    full = Tokenizer.from_file(vocabulary_path())
    texts = [t or "" for t in odd_texts] + ["İstanbul ΣΑΣ <|endoftext|> it's 'tis\x85x y\x1cz Naïve,café. é 12.5,3 ", "ernt!!.. x### Éa$$$ A.B\n\nc"]
    got = tokenizer(vocabulary_path()).encode(texts)
    assert [np.frombuffer(b, "<u4").tolist() for b in got] == [full.encode(t, add_special_tokens=False).ids for t in texts]


def test_every_id_is_packed_once_and_in_order(docs, odd_texts):
    texts = [*odd_texts, *(f"the cat {i} sat on mat {i % 7} " * (i % 50) for i in range(300))]
    table = docs(texts, [None, *range(1, len(texts) - 1), 5])  # one id is missing, one occurs twice
    pieces = pack_sequences(table, window=256).toPandas()
    full, want = Tokenizer.from_file(vocabulary_path()), []
    for t in texts:
        want += [*full.encode(t or "", add_special_tokens=False).ids, 1]
    got = np.concatenate([np.frombuffer(b, "<u4") for b in pieces.ids])
    assert sorted(got.tolist()) == sorted(want)
    for doc_id, rows in pieces[pieces.doc_id.notna() & (pieces.doc_id != 5)].groupby("doc_id"):
        rows = rows.sort_values("start")
        ids = np.concatenate([np.frombuffer(b, "<u4") for b in rows.ids]).tolist()
        assert ids == [*full.encode(texts[int(doc_id)] or "", add_special_tokens=False).ids, 1]
        assert rows.start.tolist() == [0, *rows.length.cumsum()[:-1]]
    sizes = pieces.groupby("sequence_id").length.sum()
    assert sizes.max() <= 256 and sizes.sum() > 0.9 * 256 * len(sizes)
    placed = pieces.sort_values(["sequence_id", "offset"])
    assert (placed.offset == placed.groupby("sequence_id").length.cumsum() - placed.length).all()
    assert pack_sequences(table.limit(0)).count() == 0


def test_similar_texts_meet_in_a_sequence_among_many_shards(docs):
    names = "dog cat bird fish tree house river stone bread milk chair table door window horse sheep king queen ship road field cloud rain snow wind fire gold iron salt sugar apple grape lemon rice corn bean hand foot head heart eye nose mouth ear arm leg book pen paper ink song drum bell clock lamp glass cup plate knife spoon fork shirt shoe hat coat ring".split()
    pairs = list(itertools.combinations(names, 2))
    texts = [f"{a} {b} " * 8 for a, b in pairs] * 2  # far more than one shard holds
    pieces = pack_sequences(docs(texts), window=34).toPandas()
    home = pieces.groupby("doc_id").sequence_id.agg(set)
    met = np.mean([bool(home[i] & home[i + len(pairs)]) for i in range(len(pairs))])
    assert met > 0.9


def test_neighbours_come_by_shared_rare_terms():
    pieces = [np.array(p, "<u4") for p in ([1, 2, 3], [1, 9, 9], [1, 2, 3, 4], [7, 8])]
    shard = Shard(pieces, np.array([0.1, 0.1, 2, 2, 2, 2, 2, 2, 2, 2]), 3.0)
    assert shard.neighbours(0, np.array([False, True, True, True])).tolist() == [2, 1]

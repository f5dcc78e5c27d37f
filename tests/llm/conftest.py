import pytest


@pytest.fixture
def docs(spark):
    """A table of documents from texts; further columns have names that the operators use themselves."""

    def make(texts, ids=None, **columns):
        ids = range(len(texts)) if ids is None else ids
        columns = {"lang": ["en"] * len(texts), "source": ["a"] * len(texts), **columns}
        rows = [
            (i, t, columns["lang"][k], columns["source"][k], None if t is None else len(t), "x", 1.5)
            for k, (i, t) in enumerate(zip(ids, texts, strict=True))
        ]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, digest string, score double")

    return make


@pytest.fixture
def odd_texts():
    """Made-up texts at the edges: null, empty, blank, one word, repeated, long, other scripts."""
    return [None, "", " \n ", "word", "word", "a b c d", "тест слово", "x " * 60_000, "é́ ß 日本語 \x00", "tab\tand\x0bmore"]

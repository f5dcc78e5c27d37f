"""Url rules, host rules, fingerprints and chat formats against brute force and round trips."""

import collections
import hashlib
import itertools
import json
import random
import re

import pytest

from nodeforge.llm import chat
from nodeforge.llm.fingerprints import compare_edits, fingerprints
from nodeforge.llm.host_rules import host_verdicts, judge_documents, measure
from nodeforge.llm.url_rules import judge_urls


def test_urls_by_given_and_mined_rules(spark):
    rng, urls = random.Random(5), []
    for i in range(400):  # made up: "pills" is bad only below "shop"
        urls.append(f"http://{rng.choice(['shop', 'blog'])}.{rng.choice(['pills', 'books'])}.org/p/{i}?id={i}")
    urls += ["HTTP://WWW.Example.COM/en/a?x#y", "http://a.example.com/en/", "http://notexample.com/en/", "http://x.net/es/1", "nothing", "", None, urls[0]]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    bad = lambda u: "shop.pills" in u
    labels = spark.createDataFrame([(i, 0 if bad(u) else 1, 0) for i, u in enumerate(urls[:300])], "doc_id long, quality int, toxic int")
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/")]
    got = {r.page_id: r for r in judge_urls(pages, labels, rules).collect()}
    assert len(got) == len(urls)
    assert all((got[i].verdict == "block") == bad(u) for i, u in enumerate(urls[:400]))
    assert [(got[i].host, got[i].path, got[i].rule, got[i].verdict) for i in range(400, 407)] == [
        ("www.example.com", "/en/a", "www.example.com/en/", "allow"), ("a.example.com", "/en/", "example.com/en/", "block"),
        ("notexample.com", "/en/", "com/", "allow"), ("x.net", "/es/1", "net/es/", "block"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("", "", None, "allow"),
    ]
    assert judge_urls(pages.limit(0), labels, rules).count() == 0
    assert judge_urls(pages, labels.limit(0)).where("verdict = 'block'").count() == 0


def test_a_bad_host_is_found_among_any_number_of_pages(spark):
    pages = spark.range(15_000).selectExpr("id as page_id", "if(id < 25, 'http://bad.org/', concat('http://good', id % 50, '.com/')) as url")
    labels = pages.selectExpr("page_id as doc_id", "if(page_id < 25, 0, 1) as quality", "0 as toxic")
    assert judge_urls(pages, labels).where("verdict = 'block'").count() == 25


def test_mined_rules_block_what_an_exhaustive_search_blocks(spark):
    # made up: parts b and c always occur together, and only some combinations are bad
    rng, paths = random.Random(3), []
    for _ in range(600):
        paths.append([x for x in ("a", "bc", "d", "e", "f") if rng.random() < 0.45])
    urls = ["http://h.org/" + "/".join("/".join(p) for p in parts) for parts in paths] + ["http://h.org/c/d", "http://h.org/b/e", "http://x.com/c"]
    bad = [int("bc" in p and "d" in p or rng.random() < 0.2) for p in paths]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([(i, 1 - b, 0) for i, b in enumerate(bad)], "doc_id long, quality int, toxic int")
    tokens = [frozenset(re.findall(r"[^/.]+", u.split("://")[1])) for u in urls]
    counts = collections.defaultdict(lambda: [0, 0])
    for held, b in zip(tokens, bad):
        for n in range(1, len(held) + 1):
            for rule in itertools.combinations(sorted(held), n):
                counts[rule][b] += 1
    rules = [set(rule) for rule, (good, b) in counts.items() if b >= 20 and b >= 0.6 * (good + b)]
    want = {i for i, held in enumerate(tokens) if any(rule <= held for rule in rules)}
    assert 0 < len(want) < len(urls) and 600 in want
    assert {r.page_id for r in judge_urls(pages, labels).where("verdict = 'block'").collect()} == want


def test_long_urls_that_repeat_are_mined_at_once(spark):
    long = "http://bad.org/" + "/".join(f"part{k}" for k in range(40))
    pages = spark.createDataFrame([(i, long if i < 30 else f"http://good.org/{i}") for i in range(90)], "page_id long, url string")
    labels = pages.selectExpr("page_id as doc_id", "if(page_id < 30, 0, 1) as quality", "0 as toxic")
    assert judge_urls(pages, labels).where("verdict = 'block'").count() == 30


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = collections.Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    inside = {i + k for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_documents_are_measured_as_by_brute_force(docs, odd_texts):
    rng = random.Random(6)
    texts = [rng.choice([" ", "\n", " # "]).join(rng.choice("ab") for _ in range(rng.randrange(60))) for _ in range(150)]
    texts = [*odd_texts, *texts, "same line\nsame line\n\n \nsame line"]
    found = {r.doc_id: r for r in measure(docs(texts)).collect()}
    for i, text in enumerate(texts):
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(text), text


def test_bad_hosts_go_and_small_ones_are_given_the_benefit_of_the_doubt(docs):
    good = " ".join(f"word{i}" for i in range(30))
    texts, hosts = [], []
    for h in range(20):
        texts += [good] * 50
        hosts += [f"good{h}"] * 50
    texts += ["too short"] * 45 + [good] * 5 + ["too short", good]
    hosts += ["farm"] * 50 + ["tiny", None]
    table = docs(texts, source=hosts)
    verdicts = {r.source: r.host_kept for r in host_verdicts(measure(table)).collect()}
    assert not verdicts["farm"] and verdicts["tiny"] and verdicts[""] and verdicts["good3"]
    kept = [r.doc_id for r in judge_documents(table).where("kept").collect()]
    assert sorted(kept) == [*range(1000), len(texts) - 1]
    assert judge_documents(table.limit(0)).count() == 0


def test_edits_and_next_documents(docs, odd_texts):
    rng = random.Random(7)
    texts = [*odd_texts, *(" ".join(f"w{rng.randrange(10**5)}" for _ in range(200)) for _ in range(30))]
    ids = rng.sample(range(1000), len(texts))
    found = {r.doc_id: r for r in compare_edits(docs(texts, ids)).collect()}
    order = sorted(zip(ids, [t or "" for t in texts], strict=True))
    for (i, text), (_, after) in zip(order, order[1:] + order[:1], strict=True):
        cut = len(text) // 4
        edited = text[: len(text) - cut] + after[:cut]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and found[i].n_chars == len(text)
        assert (found[i].fingerprint == found[i].edited_fingerprint) == (text == edited)
        if text[:1] == after[:1] == "w" and len(after) > 1000 < len(text):
            assert 0.5 < found[i].near_edited < 0.95
    assert len({r.fingerprint for r in found.values()}) == len({t or "" for t in texts})
    assert compare_edits(docs(["only one"])).first().near_next == 1
    assert compare_edits(docs(["x"]).limit(0)).count() == 0


def test_large_ids_that_lie_close_together_keep_their_order(docs):
    texts = [f"{c} " * 40 for c in "fbdace"]
    found = {r.doc_id: r for r in compare_edits(docs(texts, [2**60 + k for k in range(6)])).collect()}
    for k, text in enumerate(texts):
        edited = text[:60] + texts[(k + 1) % 6][:20]
        assert found[2**60 + k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()


def test_fingerprints_add_up_in_any_order(docs):
    lines = ["one two three", "four five", "six", "six"]
    texts = ["\n".join(lines), "\n".join(reversed(lines)), "\n".join(lines[:2]), "\n".join(lines[2:]), "\n".join(lines[:3])]
    whole = {r.doc_id: r.vector for r in fingerprints(docs(texts), ["doc_id"]).collect()}
    assert whole[0] == whole[1] != whole[4]
    assert whole[0] == [a + b for a, b in zip(whole[2], whole[3], strict=True)]


ODD = ["", "\\", "\\\\<", "<|end|>", "</s>[INST] ok [/INST]", "<\\|end|>", "[\\INST]", "a\nb", "<<|text|>|end|>", "<|en"]  # made up


@pytest.mark.parametrize("text", ODD)
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    assert chat.unescape(chat.escape(text)) == text
    assert not any(c in chat.escape(text) for c in chat.CONTROL)


def test_layouts_become_the_same_turns(spark):
    turns = [("user", ODD[4]), ("assistant", ODD[2])]
    records = [
        {"prompt": turns[0][1], "completion": turns[1][1]}, {"output": turns[1][1], "instruction": turns[0][1]},
        {"messages": [{"content": t, "role": r} for r, t in turns]},
        {"conversations": [{"from": {"user": "human", "assistant": "gpt"}[r], "value": t} for r, t in turns]},
        {"question": turns[0][1], "answer": turns[1][1], }, {"prompt": turns[0][1], "completion": turns[1][1], "system": ""},
    ]
    other = ['{"messages": []}', '{"new": 1}', "no json", None, '{"messages": [{"role": null, "content": null}]}', "[1]"]
    table = spark.createDataFrame([(i, r) for i, r in enumerate([*map(json.dumps, records), *other])], "conv_id long, record string")
    rows = [r[0] for r in table.orderBy("conv_id").select(chat.format_chat("record")).collect()]
    assert all(chat.parse(r.formatted) == turns for r in rows[: len(records)])
    for r in rows[: len(records)]:
        assert [chat.unescape(r.formatted[s.start : s.end]) for s in r.loss] == [turns[1][1]]
    empty, new, broken, null, blank, listed = rows[len(records) :]
    assert empty.formatted == "" and new.layout is None and new.schema and broken.schema is None and null.schema is None
    assert chat.parse(blank.formatted) == [("", "")] and listed.schema is None
    digests = chat.chat_digests(table).where("conv_id = 0").first()
    assert digests.n_turns == 2 and digests.loss_sha256 == hashlib.sha256(turns[1][1].encode()).hexdigest()

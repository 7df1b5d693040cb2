"""Conversation repair, licence scan and ranked search against brute-force versions, on small
made-up rows with nulls, repeats, empty texts and columns whose names clash."""

import heapq
import math
import random
import re
from collections import Counter

import pytest

from sparkwell.llm import conversation_repair, license_scan, ranked_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def cheapest(turns):
    """Least cost and then first edits, by growing edit strings in that order until one is complete."""
    steps = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
    queue = [(0, "", 0, "")]
    while queue:
        cost, edits, at, last = heapq.heappop(queue)
        if at == len(turns) and last in ("", "a"):
            return cost, edits
        due = "a" if last == "u" else "u"
        heapq.heappush(queue, (cost + 2, edits + "I", at, due))
        if at < len(turns):
            initial, must_go, breaks_off = turns[at]
            heapq.heappush(queue, (cost + 3, edits + "D", at + 1, last))
            if not must_go:
                heapq.heappush(queue, (cost + 2 + breaks_off, edits + "R", at + 1, due))
                if (last, initial) in steps:
                    heapq.heappush(queue, (cost + breaks_off, edits + "K", at + 1, initial))


def test_cheapest_edits_match_a_search_of_all():
    rng = random.Random(1)
    for _ in range(1500):
        turns = [(rng.choice("suaauo"), rng.random() < 0.15, rng.random() < 0.2) for _ in range(rng.randrange(8))]
        kinds = "".join("-" if gone else initial.upper() if cut else initial for initial, gone, cut in turns)
        assert conversation_repair.cheapest_edits(kinds) == cheapest(turns), kinds


def test_conversations_are_repaired(spark):
    # Made-up chat turns: a clean one, one with every fault, one of nulls, and a repeated row.
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
            (2, 5, "assistant", "Well?"), (2, 1, "user", " \t"), (2, 2, "user", "And"), (2, 5, "assistant", "Well?"),
            (3, None, None, None), (3, None, "user", "x."), (None, 1, "user", "Long. " * 50_000)]
    df = spark.createDataFrame([(*r, 9, "x") for r in rows], "conv_id long, turn long, role string, text string, id long, gaps string")
    found = {r.conv_id: r for r in conversation_repair.repair_conversations(df.repartition(4)).collect()}
    fields = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    assert {k: tuple(r[f] for f in fields) for k, r in found.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 1, 1, 2, 7, "DKKD"), 3: (0, 1, 0, 0, 1, 5, "DKI"), None: (0, 0, 0, 0, 0, 2, "KI")}
    assert [tuple(t) for t in found[2].repaired] == [("user", "And"), ("assistant", "Well?")]
    assert [tuple(t) for t in found[3].repaired] == [("user", "x."), ("assistant", "")]
    assert len(found[None].repaired[0].text) == 300_000
    assert conversation_repair.repair_conversations(df.limit(0)).collect() == []


def test_long_conversation_over_many_batches(spark):
    turns = spark.range(30_000).selectExpr("id % 2 as conv_id", "id div 2 as turn",
                                           "if((id div 2) % 2 = 0, 'user', 'assistant') as role", "concat(id, '.') as text")
    found = conversation_repair.repair_conversations(turns).collect()
    assert [(r.cost, r.audit, len(r.repaired)) for r in found] == [(0, "K" * 15_000, 15_000)] * 2


def test_fixed_phrases_are_found_everywhere(spark):
    parts = ["Under the", "MIT", "license", "licence,", "Apache License,", "Version 2.0", "version\n20", "CC BY-NC", "cc-by", "nc", "É", "ünder", ""]
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choice(parts) for _ in range(rng.randrange(14)))) for i in range(200)]
    rows += [(200, None), (201, ""), rows[3], (None, "cc by nc " * 30_000)]
    found = license_scan.scan_licences(spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n_words int").repartition(3))
    expected = []
    for doc, text in rows:
        w = words(text)
        places = [(i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(w))
                  if w[i:i + len(phrase.split())] == phrase.split()]
        expected.append((doc, len(w), sorted(places)))
    got = [(r.doc_id, r.n_words, sorted((d.first_word, d.label) for d in r.licences if d.fixed_phrase)) for r in found.collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert license_scan.scan_licences(found.selectExpr("doc_id", "'' as text").limit(0)).collect() == []


@pytest.mark.parametrize("text,labels", [
    ("This work is licensed under the GNU General Public License, version 3.", {"gpl-3"}),
    ("Distributed under the terms of the GNU Lesser General Public Licence v2.1", {"lgpl-2.1"}),
    ("SPDX-License-Identifier: BSD-3-Clause", {"bsd-3-clause"}),
    ("Text is available under the Creative Commons Attribution-ShareAlike 4.0 License", {"cc-by-sa"}),
    ("published under CC BY-NC-SA 4.0; code under the MIT license", {"cc-by-nc-sa", "cc-by-nc", "mit"}),
    ("released under the Mozilla Public License 2.0 and the BSD license", {"mpl-2", "bsd"}),
    ("He was licensed to drive in general, and his public license of 1999 was BSD", set()),
])
def test_named_licences(text, labels):
    joined = b" %s " % b" ".join(license_scan.words_of(text))
    assert {rule.label for _, _, rule in license_scan.detect(joined, license_scan.signatures())} == labels


def ranking(docs, items, k):
    """Scores of all documents for all items, straight from the definition."""
    counts = [(doc, Counter(words(text))) for doc, text in docs if words(text)]
    n_docs, length = len(counts), sum(c.total() for _, c in counts)
    df = Counter(term for _, c in counts for term in c)
    queries, out = {}, []
    for item, text in items:
        queries.setdefault(item, set()).update(words(text))
    for item, terms in queries.items():
        scores = []
        for doc, c in counts:
            m = 100 - 50 + 50 * c.total() * n_docs // length
            scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                                * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m)) for t in terms if t in c), doc is not None, doc or 0, doc))
        best = sorted(s for s in scores if s[0] < 0)[:k]
        out += [(item, rank, s[3], -s[0]) for rank, s in enumerate(best, start=1)]
    return sorted(out, key=str)


def test_search_matches_all_scores(spark):
    rng = random.Random(3)
    letters = [*"abcdefghijkl", "É", "É", "rare1", "B"]
    docs = [(i, " ".join(rng.choices(letters, range(16, 0, -1), k=rng.randrange(30)))) for i in range(300)]
    docs += [(i + 1000, docs[7][1]) for i in range(12)] + [(500, None), (501, "..."), docs[4], (None, "a b, c"), (502, "a " * 200_000)]
    items = [(i, " ".join(rng.choices(letters, k=6))) for i in range(5)] + [(9, None), (10, "none such"), (2, "rare1"), (11, docs[7][1])]
    df = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, rank int, n int").repartition(3)
    asked = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, score string")
    expected = ranking(docs, items, 10)
    assert sorted((tuple(r) for r in ranked_search.rank_documents(df, asked, k=10).collect()), key=str) == expected
    in_blocks = ranked_search.rank_documents(df, asked, k=10, block=3)
    assert sorted((tuple(r) for r in in_blocks.collect()), key=str) == expected
    assert ranked_search.rank_documents(df.limit(0), asked).collect() == []
    assert ranked_search.rank_documents(df, asked.limit(0)).collect() == []


def test_small_treaps_and_ties(spark):
    docs = [(i, "a b" if i % 3 else "a") for i in range(70)]
    df = spark.createDataFrame(docs, "doc_id long, text string").coalesce(2)
    terms = [{b"a", b"b"}, {b"b"}]
    expected = ranking(docs, [(0, "a b"), (1, "b")], 20)
    for columns in (1, 7, 1000):
        found = ranked_search.search(df, terms, 20, columns=columns)
        assert sorted((tuple(r) for r in found.collect()), key=str) == expected

"""The corpus operators against brute-force versions, round trips and held-out accuracy, on small
made-up rows with nulls, repeats, empty texts and columns whose names clash."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkwell.llm import (decontamination, html_extraction, language_id, line_dedup, lm_scoring, packing,
                           quality_classifier, quality_rules, simhash_dedup, token_shards)
from sparkwell.llm.tokens import ChunkTokenizer, tokenizer_file

EMPTY = "doc_id long, text string"


def made_up(spark, rows, extra="id long, gone string, key int"):
    """Rows of (doc_id, text) with further columns that are named like the operators' own."""
    return spark.createDataFrame([(*r, 7, "x", 1) for r in rows], f"{EMPTY}, {extra}").repartition(3)


def sentences(seed, n, words=40, letters="abcdefgh"):
    rng = random.Random(seed)
    rows = [(i, " ".join(rng.choice(letters) for _ in range(rng.randrange(words)))) for i in range(n)]
    return [*rows, (n, None), (n + 1, ""), (None, "a b c a b c"), rows[3], rows[3]]


def by_text(rows):
    return sorted((tuple(r) for r in rows), key=str)


def test_decontamination_matches_brute_force(spark):
    docs = sentences(1, 40, 60, "ab c É d.e f".split())
    items = [(i, t) for i, t in sentences(2, 9, 17, "ab c É d.e f".split())] + [(2, docs[5][1]), (50, docs[7][1])]
    found = decontamination.benchmark_hits(made_up(spark, docs), spark.createDataFrame(items, "item_id long, text string"))

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = {}
    for item, text in items:
        w = words(text)
        size = min(13, len(w))
        for s in range(len(w) - size + 1 if w else 0):
            windows.setdefault(tuple(w[s:s + size]), set()).add(item)
    expected = []
    for doc, text in docs:
        w, hit, ids = words(text), set(), set()
        for size in {len(k) for k in windows}:
            for s in range(len(w) - size + 1):
                if tuple(w[s:s + size]) in windows:
                    hit.update(range(s, s + size))
                    ids |= windows[tuple(w[s:s + size])]
        expected.append((doc, len(w), len(hit), sorted(str(i) for i in ids if i is not None)))
    assert by_text(found.collect()) == by_text(expected)
    none = decontamination.benchmark_hits(made_up(spark, docs), spark.createDataFrame([], "item_id long, text string"))
    assert none.where("n_hit = 0").count() == len(docs)


def test_alignment_keeps_the_order_of_both():
    rng = random.Random(4)
    for k in range(2000):
        a, b = ([rng.randrange(5 if k % 2 else 30) for _ in range(rng.randrange(14))] for _ in range(2))
        pairs = line_dedup.aligned(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))


def words_in_common_runs(later, earlier, size):
    known = {tuple(earlier[j:j + size]) for j in range(len(earlier) - size + 1)}
    return {i + t for i in range(len(later) - size + 1) if tuple(later[i:i + size]) in known for t in range(size)}


def test_aligned_blocks_are_the_common_runs(monkeypatch):
    rng = random.Random(14)
    numbers = [rng.getrandbits(64) for _ in range(3000)]
    common = found = 0
    for k in range(300):
        words = numbers[:(12, 200, 3000)[k % 3]]
        passages = [rng.choices(words, k=rng.randrange(40, 90)) for _ in range(5)]
        later, earlier = ([w for _ in range(rng.randrange(8)) for w in [*rng.choice(passages), *rng.choices(words, k=rng.randrange(30))]]
                          for _ in range(2))
        later, earlier = np.array(later, np.uint64), np.array(earlier, np.uint64)
        expected = words_in_common_runs(later.tolist(), earlier.tolist(), 50)
        got = set(np.flatnonzero(line_dedup.shared_words(later, earlier, 50)).tolist())
        assert got <= expected
        assert set(np.flatnonzero(line_dedup.shared_words(later, earlier, 50, every_run=True)).tolist()) == expected
        common, found = common + len(expected), found + len(got)
    assert found >= 0.99 * common > 0
    monkeypatch.setattr(line_dedup, "aligned", lambda a, b: [])
    assert not line_dedup.shared_words(later, later, 50).any()


def test_alignment_of_very_long_texts():
    rng = np.random.default_rng(3)
    earlier = rng.integers(1, 2 ** 63, 1_000_000).astype(np.uint64)
    later = np.concatenate([earlier[600_000:], rng.integers(1, 2 ** 63, 1000).astype(np.uint64), earlier[:600_000]])
    assert np.flatnonzero(~line_dedup.shared_words(later, earlier, 50)).tolist() == list(range(400_000, 401_000))


def test_repeated_runs_of_random_documents_go(spark):
    rng = random.Random(15)
    vocabulary = [f"w{i}" for i in range(500)]
    passages = [rng.choices(vocabulary, k=rng.randrange(50, 120)) for _ in range(8)]
    docs = [(i, [w for _ in range(rng.randrange(5)) for w in [*rng.choice(passages), *rng.choices(vocabulary, k=rng.randrange(40))]])
            for i in range(60)]
    expected = {}
    for i, words in docs:
        repeated = set().union(*(words_in_common_runs(words, earlier, 50) for _, earlier in docs[:i]))
        expected[i] = [w for k, w in enumerate(words) if k not in repeated]
    rows = made_up(spark, [(i, " ".join(w)) for i, w in docs])
    whole, aligned = ({r.doc_id: r.text.split() for r in line_dedup.drop_repeated_passages(rows, every_run=every).collect()}
                      for every in (True, False))
    assert whole == expected
    repeated, missed = (sum(len(a[i]) - len(expected[i]) for i in expected) for a in (dict(docs), aligned))
    assert 0 <= missed <= 0.01 * repeated


def test_passages_stay_with_the_earliest_document(spark):
    passage = "\n".join(" ".join(f"p{k}w{i}" for i in range(30)) for k in range(2))
    rows = [(5, f"five\n{passage}\nend"), (9, f"nine\n{passage}"), (7, passage), (3, "short line"), (4, "short line"),
            (11, None), (12, ""), (None, passage), (5, f"five\n{passage}\nend")]
    out = line_dedup.drop_repeated_passages(made_up(spark, rows))
    assert out.columns == ["doc_id", "text", "id", "gone", "key"]
    assert by_text(out.select("doc_id", "text").collect()) == by_text(
        [rows[0], (9, "nine"), (7, ""), *rows[3:]])
    assert line_dedup.drop_repeated_passages(spark.createDataFrame([], EMPTY)).count() == 0


def test_passages_that_start_and_end_within_lines_go(spark):
    rng = random.Random(5)

    def made(n):
        return [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
    passage, short = made(50), made(49)
    rows = [(1, " ".join([*made(30), *passage, *made(30)])), (2, " ".join([*made(9), *short, *made(9)])),
            (3, f"one two {' '.join(passage[:20])}\n{'  '.join(passage[20:])} three\nfour"),
            (4, f"one {' '.join(short)} two"), (5, f"five\n{' '.join(passage)}\nsix {' '.join(passage)}\nseven"),
            # Only half of the passage is in the first document that has any of it.
            (0, " ".join([*passage[:30], *made(9), *passage[20:]]))]
    found = dict(by_text(line_dedup.drop_repeated_passages(made_up(spark, rows)).select("doc_id", "text").collect()))
    assert found == {**dict(rows), 3: "one two three\nfour", 5: "five\nsix\nseven"}


def test_simhash_groups_match_all_pairs(spark):
    rng = random.Random(6)
    base = [rng.choice("abcdefgh") * 3 for _ in range(400)]
    near = [" ".join([*base[:k], "x", *base[k + 1:]]) for k in range(0, 400, 7)]
    docs = sentences(7, 60) + [(100 + i, t) for i, t in enumerate(near)]
    found = simhash_dedup.near_duplicate_groups(made_up(spark, docs)).collect()

    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    prints = [fingerprint(t) for _, t in docs]
    group = list(range(len(docs)))
    for i in range(len(docs)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((d for (d, _), h in zip(docs, group) if h == g and d is not None), default=None) for g in group}
    assert by_text(found) == by_text([(d, f"{p:016x}", least[g]) for (d, _), p, g in zip(docs, prints, group)])
    kept = simhash_dedup.keep_one_of_each_group(made_up(spark, docs)).where("doc_id IS NOT NULL")
    assert {r.doc_id for r in kept.collect()} == {least[g] for g in group} - {None}


def test_large_postings_are_split_without_losing_links(spark):
    prints = [(int(1 << a | 1 << b),) for a in range(20) for b in range(a)]
    links = simhash_dedup.fingerprint_links(spark.createDataFrame(prints, "print long"), block=16).collect()
    assert all((r.a ^ r.b).bit_count() <= 3 for r in links)
    joined = {p: p for p, in prints}
    for r in links:
        joined = {k: joined[r.a] if v == joined[r.b] else v for k, v in joined.items()}
    assert len(set(joined.values())) == 1


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunk_tokenizer_equals_the_tokenizer(name):
    texts = ["a  b", " a ", "\n\n a\n", "a \n b", "<|endoftext|> A <|STARTOFTEXT|>", "Don't, we're!! x%%% 12.5", "é ́a İ ΟΔΟΣ.", "\0 a", ""]
    ours, theirs = ChunkTokenizer(tokenizer_file(name)), Tokenizer.from_file(tokenizer_file(name))
    for text in texts * 2:
        assert ours.encode(text).tolist() == theirs.encode(text, add_special_tokens=False).ids


def test_chunk_tokenizer_on_letters_that_change_case():
    path = tokenizer_file("word_bpe_49k.json")
    plain, chunks, rng = Tokenizer.from_file(path), ChunkTokenizer(path), random.Random(5)
    texts = ["YENİ.", "İ,", "a İ. b"] + ["".join(rng.choices("aBßİıŉǰΐ .,;!é\u0307中", k=9)) for _ in range(3000)]
    assert [chunks.encode(t).tolist() for t in texts] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_chunk_tokenizer_on_western_letters():
    path = tokenizer_file("word_bpe_49k.json")
    plain, chunks, rng = Tokenizer.from_file(path), ChunkTokenizer(path), random.Random(6)
    texts = ["".join(rng.choices("aÉéßÿŸŠœºµˆ“’€×÷ \n\t\xa0\x1c\x85.,!'s1²", k=12)) for _ in range(5000)]
    assert [chunks.encode(t).tolist() for t in texts] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_chunk_tokenizer_encodes_a_word_once_for_all_its_forms():
    chunks = ChunkTokenizer(tokenizer_file("word_bpe_49k.json"))
    assert len(set(chunks.encode("Été\nété ÉTÉ\tété").tolist())) * 4 == len(chunks.encode("Été\nété ÉTÉ\tété"))
    assert list(chunks._cache) == ["été"]


def test_packing_places_every_token_once(spark):
    docs = sentences(8, 50, 400)
    path = tokenizer_file("byte_bpe_50k.json")
    rows = packing.pack_documents(made_up(spark, docs), path, capacity=64).collect()
    encode = Tokenizer.from_file(path).encode
    tokens = Counter(len(encode(t or "", add_special_tokens=False).ids) + 1 for _, t in docs)
    assert sum(r.length for r in rows) == sum(n * k for n, k in tokens.items())
    bins = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == bins.get(r.sequence_id, 0) and (r.piece == 0 or r.length == 64)
        bins[r.sequence_id] = r.offset + r.length
    assert max(bins.values()) <= 64 and len(bins) <= 1.1 * sum(bins.values()) / 64 + 3


def test_compression_leaves_no_frequent_pair():
    rng = np.random.default_rng(8)
    for high in (2, 5, 300):
        tokens, ends = rng.integers(0, high, 5000).astype(np.uint32), np.array([1, 40, 41, 3000, 5000])
        symbols, cuts, rules, first = token_shards.compress(tokens, ends)
        lengths = token_shards.rule_lengths(rules, first)
        documents = np.split(symbols, cuts[:-1])
        assert [token_shards.expand(d, rules, lengths, first).tolist() for d in documents] == [
            d.tolist() for d in np.split(tokens, ends[:-1])]
        pairs = Counter(pair for d in documents for pair in zip(d.tolist(), d.tolist()[1:]))
        assert max(pairs.values()) < 8
        assert len(symbols) < len(tokens) or high == 300


def test_pairs_are_found_though_they_share_slots():
    rng = np.random.default_rng(3)
    known = np.unique(rng.integers(0, 1 << 50, 300))
    pairs = np.concatenate([rng.choice(known, 2000), rng.integers(0, 1 << 50, 2000)])
    at, kind = token_shards._find(known, pairs, bits=4)
    assert at.tolist() == np.flatnonzero(np.isin(pairs, known)).tolist()
    assert (known[kind] == pairs[at]).all()


def test_token_store_round_trip(spark, tmp_path):
    docs = sentences(9, 50, 300)
    path = tokenizer_file("word_bpe_49k.json")
    token_shards.write_token_store(made_up(spark, docs), f"{tmp_path}/store", path, shard_tokens=500)
    encode, start = Tokenizer.from_file(path).encode, 0
    found = sorted(token_shards.read_token_store(spark, f"{tmp_path}/store").collect(), key=lambda r: r.start)
    for row, (doc, text) in zip(found, sorted(docs, key=lambda d: (d[0] is not None, d[0] or 0)), strict=True):
        ids = [*encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, row.n_tokens) == (doc, start, len(ids))
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        start += len(ids)


@pytest.mark.parametrize("order", [1, 3])
def test_language_model_scores_match_brute_force(spark, order):
    docs = sentences(10, 40)
    found = lm_scoring.language_model_scores(made_up(spark, docs), order=order, chunk_words=100).collect()
    texts = [(t or "").lower().split() for _, t in docs]
    grams = [[Counter(tuple(w[i - n:i + 1]) for i in range(n, len(w))) for n in range(order)] for w in texts]
    total, size = [sum((g[n] for g in grams), Counter()) for n in range(order)], sum(map(len, texts))
    expected = []
    for (doc, _), w, own in zip(docs, texts, grams):
        score = 0.0
        for i in range(len(w)):
            top = min(i, order - 1)
            for n in range(top, -1, -1):
                gram = tuple(w[i - n:i + 1])
                if (count := total[n][gram] - own[n][gram]) > 0:
                    context = total[n - 1][gram[:-1]] - own[n - 1][gram[:-1]] if n else size - len(w)
                    score += math.log(0.4) * (top - n) + math.log(count / context)
                    break
            else:
                score += math.log(0.4) * top - math.log(size - len(w) + 1)
        expected.append((doc, len(w), round(score, 6)))
    assert by_text((r.doc_id, r.n_words, round(r.log_score, 6)) for r in found) == by_text(expected)


def test_ngram_hashes_use_forty_bits_beside_the_part():
    words = np.arange(1, 2000, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    grams, _ = lm_scoring.grams_of(words, np.arange(len(words)), 3, 4)
    assert int(grams.max()).bit_length() == 44 and lm_scoring.GRAM_BITS <= 8 * lm_scoring.GRAM_BYTES


def test_held_out_quality_and_language(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 1
    model = quality_classifier.fit_quality_model(docs, labels.where(~held))
    rows = quality_classifier.score_quality(docs, model).join(labels.where(held), "doc_id").collect()
    assert sum((r.score >= 0.3) == (r.quality == 1) for r in rows) >= 0.93 * len(rows)
    speech = language_id.predict_language(docs, language_id.fit_language_model(docs.where(~held)))
    rows = speech.join(docs.where(held).select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)


def test_classifiers_without_labels_or_letters(spark):
    docs = made_up(spark, [(1, None), (2, ""), (3, "12 ² ½ ① ?"), (4, "word"), (None, "word")])
    nothing = spark.createDataFrame([], "doc_id long, quality int")
    model = quality_classifier.fit_quality_model(docs, nothing)
    assert {r.score for r in quality_classifier.score_quality(docs, model).collect()} == {0.5}
    speech = language_id.fit_language_model(docs.withColumn("lang", F.lit("xx")))
    found = {r.doc_id: r.lang_pred for r in language_id.predict_language(docs, speech).collect()}
    assert found == {1: "und", 2: "und", 3: "und", 4: "xx", None: "xx"}
    unknown = language_id.fit_language_model(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in language_id.predict_language(docs, unknown).collect()} == {"und"}


def test_rule_ledger_and_ablation(spark):
    docs = [(1, "a b c a b c d"), (2, "x\nx \nx\n\n#%é"), (3, None), (4, " ".join(map(str, range(60))))]
    ledger = quality_rules.rule_ledger(made_up(spark, docs))
    rows = {r.doc_id: tuple(r)[1:7] for r in ledger.collect()}
    assert rows == {1: (7, 7, 0, 1, 0, 6), 2: (4, 6, 2, 4, 1, 0), 3: (0,) * 6, 4: (60, 110, 0, 1, 0, 0)}
    assert [r.doc_id for r in ledger.where(~quality_rules.rejected_by("v1")).collect()] == [4]
    effect = {r.rule: (r.rejected, r.only_by_it) for r in quality_rules.policy_ablation(ledger, "base").collect()}
    assert effect == {"few_words": (3, 2), "repeated_words": (1, 0)}


def test_main_text_of_pages(spark):
    page = ('<body><nav><a href="/">Home</a></nav><div class="content"><h1>Hi &amp; you</h1>\n<p>One<br>two&nbsp;three<p>Four '
            '<i>f</i>ive<div class="comments"><p>A reader wrote this long remark, which reads like any other text.</p></div></div>'
            '<script>var t = "</p>";</script><footer>All rights reserved.</footer>')
    pages = spark.createDataFrame([(1, page, "a"), (2, None, "b"), (3, "", "c"), (4, "<p>plain <b>text", "d")], "page_id long, html string, text string")
    model = html_extraction.fit_content_model()
    found = {r.page_id: r.text for r in html_extraction.extract_main_text(pages, model).collect()}
    assert found == {1: "Hi & you\nOne two three\nFour five", 2: "", 3: "", 4: "plain text"}


@pytest.mark.parametrize("icon", ['<svg class="icon"/>', "<svg />", "<math/>", "<svg>", "<svg><path d='M0'/></svg>"])
def test_text_after_an_icon_stays(icon):
    page = html_extraction.parse(f"<body>{icon}<article><p>The article.</p></article>")
    assert [text for _, text in page.blocks] == ["The article."]


def test_formulas_objects_and_examples_are_text():
    page = html_extraction.parse("<p>If <math><mi>x</mi><mspace/><mo>=</mo><mn>1</mn></math> then <object data='a'>no <b>film</b></object>."
                                 "<p>Write <xmp><b>&amp;</b></xmp> here.")
    assert [text for _, text in page.blocks] == ["If x=1 then no film.", "Write <b>&amp;</b> here."]


def test_checksum_matches_piece_ids(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    row = packing.pack_documents(spark.createDataFrame([(1, "One text.")], EMPTY), path).first()
    ids = [*Tokenizer.from_file(path).encode("One text.", add_special_tokens=False).ids, 2]
    assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())

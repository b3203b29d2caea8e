"""Corpus operators against brute force, round trips and held-out rows; all texts are made up for the tests."""

import io
import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken

from meterflow import session
from meterflow.llm import byte_bpe, imatch, jobs, labelled, language, line_dedup, near_duplicates, packing, quality, toxicity, url_rules, warc

TEXTS = [None, "", " ", "a\n\n b", "don't  stop\t2024!", "é\x85\x1c x", "word " * 3000, "aaaaaaa", " " * 60_000 + "a"]


def words(seed, n, kinds=900):
    draw = random.Random(seed)
    return [f"w{draw.randrange(kinds)}" for _ in range(n)]


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_encoding_equals_the_library_and_decodes_back(spark, vocabulary):
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens={})
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "id int, text string, IDS string")
    rows = byte_bpe.decode(byte_bpe.encode(df, vocabulary), vocabulary).collect()
    for row in rows:
        if row.text is None:
            assert row.ids is None and row.decoded is None
        else:
            assert np.frombuffer(row.ids, "<u4").tolist() == known.encode_ordinary(row.text)
            assert bytes(row.decoded).decode() == row.text
    assert byte_bpe.encode_by_library(df, vocabulary).select("ids").collect() == byte_bpe.encode(df, vocabulary).select("ids").collect()
    assert byte_bpe.encode(df.where("false"), vocabulary).count() == 0


def test_archives_round_trip_and_every_cut_yields_each_record_once(spark):
    pages = spark.createDataFrame([(1, "same", "http://a/ b"), (2, "same", None), (3, "", "u"), (4, None, "u"), (5, "é" * 9000, "u")], "page_id long, html string, url string")
    marked = warc.mark_revisits(pages, "page_id", "html")
    records = marked.selectExpr("concat('urn:', page_id) record_id", "concat('urn:', refers_to) refers_to", "url target_uri", "cast(html AS binary) payload")
    store = session.work_dir(spark, "archives")
    paths = warc.write_warc(records.coalesce(1), store)
    found = {r.record_id: r for r in warc.read_warc(spark, paths, store, range_bytes=97).collect()}
    assert len(found) == 5 and found["urn:1"].refers_to == "urn:2" and found["urn:1"].payload_bytes == 4
    assert bytes(found["urn:5"].payload).decode() == "é" * 9000 and found["urn:4"].payload_bytes == 0
    data = open(paths[0].removeprefix("file:"), "rb").read()
    for size in (1, 50, 333, len(data)):
        ids = [r["record_id"] for at in range(0, len(data), size) for r in warc.records_in_range(io.BytesIO(data), at, min(len(data), at + size))]
        assert sorted(ids) == sorted(found)


def test_boilerplate_lines_go_but_for_one_copy(spark):
    rows = [(i, "s", f"own {i}\nfooter\n") for i in range(9)] + [(9, "s", None), (10, None, "footer")]
    out = {r.id: r for r in line_dedup.drop_boilerplate_lines(spark.createDataFrame(rows, "id long, site string, text string"), "site", "id", max_ratio=0.5).collect()}
    assert out[0].text == "own 0\nfooter\n" and out[1].text == "own 1\n" and out[1].lines_dropped == 1
    assert out[9].text is None and out[10].text == "footer"


def test_a_passage_on_few_pages_of_a_large_site_goes_but_for_one_copy(spark):
    passage = " ".join(words(1, 60))
    rows = [(i, "large", f"own {i}\n{passage}" if i % 100 == 0 else f"own {i}\nmet twice {i // 2}") for i in range(3000)]
    out = line_dedup.drop_boilerplate_lines(spark.createDataFrame(rows, "id long, site string, text string"), "site", "id").collect()
    assert [r.id for r in out if passage in r.text] == [0]
    assert sum(r.lines_dropped for r in out) == 29 and all(f"own {r.id}" in r.text for r in out)


@pytest.mark.parametrize("seed", range(8))
def test_a_packing_plan_places_every_piece_without_overlap(seed):
    draw = random.Random(seed)
    counts = dict(Counter(draw.choice([draw.randint(1, 64), 5, 22, 32]) for _ in range(draw.randint(1, 900))))
    filled, ranks = {}, {}
    for length, rank, n, first, offset in packing.plan(counts, 64):
        ranks.setdefault(length, []).extend(range(rank, rank + n))
        for sequence in range(first, first + n):
            filled.setdefault(sequence, []).append((offset, length))
    assert {k: sorted(v) for k, v in ranks.items()} == {k: list(range(v)) for k, v in counts.items()}
    for own in filled.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 64
    assert len(filled) <= 1.25 * sum(k * v for k, v in counts.items()) / 64 + 1 or max(counts) > 21


def test_near_copies_share_a_group_as_in_brute_force(spark):
    texts = []
    for g in range(12):
        base = words(g, 200)
        for k in range(5):
            copy = list(base)
            for at in random.Random(g * 10 + k).sample(range(200), k):
                copy[at] = "edit" + str(k)
            texts.append(" ".join(copy))
    texts += [texts[0], "", None, "two words"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(df).collect()}
    sets = near_duplicates.multisets(texts)
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (texts[i] or "") == (texts[j] or "") or near_duplicates.similarity(sets[i], sets[j]) >= 0.8:
                low, high = sorted((group[i], group[j]))
                group = [low if x == high else x for x in group]
    assert found == dict(enumerate(group))


def test_pairs_within_a_large_family_of_one_template_are_found(spark):
    template, texts = words(1, 170, 5000), []
    for pair in range(500):
        own = words(pair + 2, 36, 5000)
        texts += [" ".join(template + own), " ".join(template + own[:-20] + [f"edit{pair}x{i}" for i in range(20)])]
    sets = near_duplicates.multisets(texts)
    assert near_duplicates.similarity(sets[0], sets[1]) >= 0.8 > near_duplicates.similarity(sets[0], sets[2])
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(df).collect()}
    assert found == {i: i // 2 * 2 for i in range(len(texts))}


def test_registers_estimate_weighted_similarity():
    items = np.arange(1, 401, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    a, b = np.full(400, 3), np.where(np.arange(400) < 200, 3, 1)
    first, second = near_duplicates.signatures([(items, a), (items, b)], 2000)
    equal = np.mean(first == second)
    assert abs(equal - near_duplicates.similarity((items, a), (items, b))) < 0.05


def test_base_counts_on_a_text_worked_out_by_hand():
    assert quality.base_counts("a b c a b c\nx#\nx#\n \n\xa0") == (9, 11, 2, 1, 6)
    assert quality.base_counts("") == (0, 0, 0, 0, 0)


def test_classifiers_tell_held_out_rows_apart(spark):
    rows = []
    for i in range(400):
        bad = i % 2
        text = " ".join(words(i, 80) + ["vilething" + str(i % 7)] * bad + ["##!!"] * (9 * bad))
        rows.append((i, text, bad, 1 - bad, "xx" if bad else "yy"))
    df = spark.createDataFrame(rows + [(999, None, 1, 0, None)], "doc_id long, text string, toxic int, quality int, lang string")
    train, test = df.where("doc_id < 300"), df.where("doc_id >= 300")
    scored = toxicity.score(test, toxicity.train(train)).where("text IS NOT NULL").collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in scored]) > 0.95
    judged = quality.judge(test.drop("toxic"), quality.train(train)).collect()
    assert np.mean([r.kept == bool(r.quality) for r in judged]) > 0.95
    assert toxicity.score(test.where("false"), toxicity.train(train.where("false"))).count() == 0


def test_toxic_expressions_late_in_texts_without_spaces_count(spark):
    draw, rows = random.Random(0), []
    ordinary = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(40)]
    for i in range(400):
        text = "".join(draw.choices(ordinary, k=120))
        rows.append((i, text[:450] + "hagbecfdhbgafehcdagh" * (i % 2) + text[450:], i % 2))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score(df.where("doc_id >= 300"), toxicity.train(df.where("doc_id < 300"))).collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in scored]) > 0.95


def test_languages_by_their_pieces(spark):
    lines = [("the house and the water", "en"), ("der hund und die katze", "de")] * 30
    model = language.train(spark.createDataFrame(lines, "text string, lang string"), ["▁the", "the", "▁und", "und", "▁d", "er", "w", "at"])
    asked = spark.createDataFrame([("the water",), ("und der",), (None,), ("12 !",), ("the" * 5000,)], "text string")
    assert [r.lang_pred for r in language.identify(asked, model).collect()] == ["en", "de", "und", "und", "en"]


def test_fingerprints_survive_edits_and_follow_the_order(spark):
    rows = [(i * 3, " ".join(words(i // 2, 30, 90))) for i in range(40)] + [(-5, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    following = {r.doc_id: r.following for r in imatch.with_following(df, parts=5).collect()}
    order = sorted(dict(rows), reverse=True)
    assert following == {k: dict(rows)[order[(i + 1) % len(order)]] for i, k in enumerate(order)}
    out = imatch.compare_edits(imatch.with_following(df), imatch.lexicon(df, max_share=0.6)).collect()
    assert len(out) == 41 and len({r.fingerprint for r in out}) == 21
    assert np.mean([r.near_edited for r in out]) > 0.2


def test_url_rules_listed_and_mined(spark):
    assert_rows = [("http://A.Example.com/en/1", "block"), ("https://www.example.com/en/", "allow"), ("http://x.net/es/", "block"),
                   ("http://spam.example.org/buy/1", "block"), ("http://good.example.org/read/1", "allow"), (None, "allow"), ("no scheme", "allow"), ("http://notcom", "allow")]
    labelled = spark.createDataFrame([(f"http://{'spam' if i % 2 else 'good'}.example.org/{'buy' if i % 2 else 'read'}/{i}", bool(i % 2)) for i in range(40)], "url string, bad boolean")
    listed = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/")]
    pages = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(assert_rows)], "page_id long, url string")
    out = url_rules.judge(pages, listed, url_rules.mine(labelled)).orderBy("page_id").collect()
    assert [r.verdict for r in out] == [v for _, v in assert_rows]


def test_blank_lines_with_carriage_returns_stay_and_own_columns_are_kept(spark):
    rows = [(i, "s", f"own {i}\r\n\r\n\t\r\nfooter\r", "mine") for i in range(5)] + [(None, "s", "footer\r", "mine")] * 2
    df = spark.createDataFrame(rows, "id long, site string, text string, gone string")
    out = line_dedup.drop_boilerplate_lines(df, "site", "id").collect()
    assert sorted(r.text for r in out) == ["", ""] + ["own 0\r\n\r\n\t\r\nfooter\r"] + [f"own {i}\r\n\r\n\t\r" for i in range(1, 5)]
    assert {r.gone for r in out} == {"mine"} and line_dedup.drop_boilerplate_lines(df.where("false"), "site", "id").count() == 0


def test_documents_without_an_id_or_with_a_shared_one_are_not_lost(spark):
    a, b, c = (" ".join(words(i, 60)) for i in range(3))
    rows = [(5, a), (5, b), (6, a), (7, b), (None, c), (None, c), (None, a), (8, c + " more"), (9, None), (None, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [r.text for r in jobs.keep_one_of_each(spark, df, "").collect()]
    assert len(kept) == 4 and {a, b} < set(kept) and (c in kept) != (c + " more" in kept)
    found = near_duplicates.near_duplicates(df).collect()
    assert len(found) == len(rows) and len({r.class_id for r in found}) == 4
    assert {r.class_id for r in found if r.doc_id in (6, 7, 8, 9)} == {6, 7, 8, 9}


def test_training_rows_are_the_labelled_ones_of_both_classes(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(3000)] + [(None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(2000)] * 2 + [(None, 1), (2500, None)], "doc_id long, toxic int")
    found = labelled.sample(docs, labels, "toxic", 400).collect()
    assert sum(r.toxic for r in found) == 200 and 300 < sum(1 - r.toxic for r in found) < 500
    assert all(r.toxic == (r.doc_id % 10 == 0) for r in found) and len({r.doc_id for r in found}) == len(found)
    assert labelled.sample(docs, labels.where("false"), "toxic", 400).count() == 0


def test_numbers_are_no_letters_and_long_runs_are_learned_whole(spark):
    lines = [("a" * 45 + "the" * 20, "en"), ("a" * 45 + "und" * 20, "de")] * 20
    model = language.train(spark.createDataFrame(lines, "text string, lang string"), ["the", "und", "a", "t", "h", "e", "u", "n", "d"])
    asked = spark.createDataFrame([("\u00bd",), ("\u2460 \u00b2",), ("the",), ("und",)], "text string")
    assert [r.lang_pred for r in language.identify(asked, model).collect()] == ["und", "und", "en", "de"]


def test_pages_without_an_id_are_archived(spark, tmp_path):
    rows = [(1, "u", "same"), (2, "u", "same"), (None, "u", "same"), (None, "v", "own"), (3, None, None)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = sorted(((r.page_id or 0, r.record_type, r.refers_to) for r in jobs.archive_pages(spark, str(tmp_path)).collect()), key=str)
    assert found == [(0, "response", None), (0, "revisit", 2), (1, "revisit", 2), (2, "response", None), (3, "response", None)]


def test_packed_pieces_have_no_gap_and_lose_no_token(spark):
    texts = [None, "", "word " * 5000] + [" ".join(words(i, i % 90)) for i in range(200)] + ["same text"] * 50
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, _bucket string")
    rows, filled = jobs.pack_documents(spark, docs, "").collect(), {}
    for r in rows:
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in filled.values():
        assert [at for at, _ in sorted(own)] == np.cumsum([0] + [n for _, n in sorted(own)])[:-1].tolist() and sum(n for _, n in own) <= 2048
    assert {r.doc_id for r in rows} == set(range(len(texts)))
    assert len(filled) <= sum(r.length for r in rows) / 2048 * 1.1 + 1

"""Corpus operators against brute-force versions on small made-up texts."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fxloom.llm import (decontamination, extraction, mixing, near_duplicates, quality_rules, substring_dedup,
                        token_totals, warc)
from fxloom.llm.html_blocks import blocks
from fxloom.sources.tables import new_work_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n, stop=9):
    """Made-up sentences of random words."""
    draw = np.random.default_rng(seed)
    return " ".join(f"w{draw.integers(400)}" + ("." if i % stop == stop - 1 else "") for i in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: long, exact and near copies, a shared passage, blank, null, odd white space, a repeated row."""
    passage, base = prose(99, 60), prose(1, 200)
    texts = [base, base, base.replace("w1.", "changed."), prose(2, 150) + " " + passage + " " + prose(3, 50),
             prose(4, 40) + ". " + passage + " " + prose(5, 90), "", None, " \t\x0b ", "One two", "word " * 300, prose(6, 6000),
             "A|B # c\n\nline\nline\n" + prose(7, 30), passage]
    rows = [(i, t, "en" if i % 2 else None, ["a", "b", None][i % 3], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[4:5], DOCS)


def texts_of(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def word_list(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_near_duplicates_equal_all_pairs(spark, docs):
    sets = {}
    for i, t in texts_of(docs).items():
        w = word_list((t or "").lower())
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicate_groups(spark, docs.withColumn("component", F.lit(1))).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_near_duplicates_without_an_id_stay_alone(spark):
    docs = spark.createDataFrame([(None, prose(1, 50)), (None, prose(1, 50)), (3, prose(1, 50))], "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(spark, docs).collect()
    assert sorted((str(r.component_id), r.kept) for r in found) == [("3", True), ("None", True), ("None", True)]


def test_decontamination_equals_window_search(spark, docs):
    items = spark.createDataFrame([(1, prose(99, 60)), (2, "One two"), (3, None), (4, "--")], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_contamination(docs, items).collect()}
    assert [i for i, r in found.items() if r.contaminated] == sorted([3, 4, 8, 12], key=list(found).index)
    assert found[3].n_hit == 60 and found[3].items == ["1"] and found[8].items == ["2"]
    none = decontamination.find_contamination(docs, items.limit(0))
    assert none.where("contaminated or n_hit > 0").count() == 0
    cut = texts_of(decontamination.cut_hit_words(docs.where("doc_id in (3, 10)"), decontamination.find_contamination(docs, items)))
    assert cut[3] == prose(2, 150) + " " + prose(3, 50) and cut[10] == texts_of(docs)[10]


def test_quality_counts_equal_plain_python(docs):
    for r in quality_rules.measure(docs).collect():
        text = texts_of(docs)[r.doc_id] or ""
        w = word_list(text)
        runs = Counter(tuple(w[k:k + 8]) for k in range(len(w) - 7))
        covered = {k + j for k in range(len(w) - 7) if runs[tuple(w[k:k + 8])] > 1 for j in range(8)}
        assert (r.n_words, r.n_repeat_words, r.word_chars) == (len(w), len(covered), sum(map(len, w)))


def test_binomial_bound_and_empty_labels(spark, docs):
    from math import comb
    p = spark.range(1).select(quality_rules.binomial_at_most(F.lit(3).cast("long"), F.lit(200), 0.05)).first()[0]
    assert p == pytest.approx(sum(comb(200, i) * .05 ** i * .95 ** (200 - i) for i in range(4)))
    none = spark.createDataFrame([], "doc_id long, quality int")
    judged = quality_rules.judge_documents(spark, docs, none)
    assert judged.where("kept = base_failed").count() == 0 and judged.count() == docs.count()


def test_cutoffs_need_few_labels_and_keep_their_guarantee(spark):
    """Made-up measures: 300 good documents per language; in the second, a third of them have many symbols."""
    rows = [(1000 * k + i, lang, False, 0.6 if lang == "code" and i % 3 == 0 else 0.0, 0.0, 0.0)
            for k, lang in enumerate(["de", "code", "few", None]) for i in range(20 if lang == "few" else 300)]
    measured = spark.createDataFrame(rows, "doc_id long, lang string, base_failed boolean, symbols_per_word double, "
                                           "capitals_share double, repeated_line_share double")
    found = quality_rules.certified_cutoffs(measured, measured.select("doc_id", F.lit(1).alias("quality")))
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == {
        "de": (0.1, 0.2, 0.3), None: (0.1, 0.2, 0.3), "code": (0.7, 0.7, 0.7), "few": (None, None, None)}


def test_passages_stay_in_their_first_place_only(spark, docs):
    left = texts_of(substring_dedup.remove_passages(docs, substring_dedup.repeated_passages(spark, docs)))
    before = texts_of(docs)
    assert left[0] == before[0] and left[3] == before[3] and left[10] == before[10] and left[6] is None
    assert left[1] == "" and prose(99, 60)[30:-30] not in left[4] and len(left[12]) < 30


def test_texts_under_one_id_are_cut_for_themselves(spark):
    rows = [(1, prose(1, 80), 0), (2, prose(2, 90), 0), (2, prose(1, 80), 0), (2, prose(3, 100), 0), (2, prose(3, 100), 0), (None, prose(1, 80), 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, cuts int")
    left = substring_dedup.remove_passages(docs, substring_dedup.repeated_passages(spark, docs))
    assert left.columns == docs.columns
    assert sorted(r.text for r in left.collect()) == sorted(["", *(row[1] for i, row in enumerate(rows) if i != 2)])


def test_one_long_sentence_is_a_passage(spark):
    long = " ".join(f"word{i}" for i in range(60)) + ". "
    docs = spark.createDataFrame([(i, f"Own {i} start. {long}Own {i} end.") for i in range(3)], "doc_id long, text string")
    left = texts_of(substring_dedup.remove_passages(docs, substring_dedup.repeated_passages(spark, docs)))
    assert left == {0: f"Own 0 start. {long}Own 0 end.", 1: "Own 1 start. Own 1 end.", 2: "Own 2 start. Own 2 end."}


def test_passages_match_wherever_they_start_and_wrap(spark):
    passages = [prose(200 + k, 50, stop=[13, 31, 99][k % 3]) for k in range(30)]
    rows = [(k, f"{prose(300 + k, 7 + k, 99)} {p} {prose(400 + k, 20, 99)}") for k, p in enumerate(passages)]
    rows += [(100 + k, f"{prose(500 + k, 40 - k, 99)} {p} {prose(600 + k, 20, 99)}".replace(" w3", "\nw3")) for k, p in enumerate(passages)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = texts_of(substring_dedup.remove_passages(docs, substring_dedup.repeated_passages(spark, docs)))
    assert all((len(left[i]) < len(text)) == (i >= 100) for i, text in rows)


def test_common_and_rare_passages_are_both_cut(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "HOT_SHARE", 8)
    docs = spark.createDataFrame([(i, prose(50, 63) + "\n" + prose(60 + i // 2, 60)) for i in range(20)], "doc_id long, text string")
    left = texts_of(substring_dedup.remove_passages(docs, substring_dedup.repeated_passages(spark, docs)))
    assert sorted(i for i, text in left.items() if not text.strip()) == list(range(1, 20, 2))
    assert all(left[i].strip() == prose(60 + i // 2, 60) for i in range(2, 20, 2))


def test_mix_meets_targets_and_repeats_itself(spark):
    rows = [(i, prose(i, 5 + 37 * (i % 11)), "en", "abc"[i % 3] if i % 7 else None, 0) for i in range(400)]
    docs = spark.createDataFrame(rows + [(999, None, None, "z", 0)], DOCS)
    found = mixing.mix_shares(spark, docs)
    assert found.count() == 401 and found.where("taken > 3 * size").count() == 0
    by_source = found.groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect()
    assert all(abs(r.taken - r.target) <= 128 for r in by_source)
    assert sorted(found.collect()) == sorted(mixing.mix_shares(spark, docs).collect())
    mixed = mixing.mixed_text(spark, docs).agg(F.sum(F.size(F.split("text", " ")))).first()[0]
    assert mixed == found.agg(F.sum("taken")).first()[0]


def test_blocks_are_permuted_by_key(spark):
    for blocks in (1, 2, 3, 7, 126, 1000):
        places = spark.range(blocks).select(*[mixing._permuted(F.col("id"), F.lit(blocks), F.lit(key)).alias(f"k{key}") for key in (1, 2)])
        orders = [list(order) for order in zip(*places.collect())]
        assert all(sorted(order) == list(range(blocks)) for order in orders)
    half = sorted(orders[0][:500])              # half a source is spread over all of it
    assert orders[0] != orders[1] and sum(b - a > 1 for a, b in zip(half, half[1:])) > 150


def test_blocks_find_their_places_backwards(spark):
    for blocks in (1, 3, 126, 1000):
        there = mixing._permuted(F.col("id"), F.lit(blocks), F.lit(5)).alias("block")
        places = spark.range(blocks).select("id", there).select("id", mixing._permuted(F.col("block"), F.lit(blocks), F.lit(5), back=True).alias("back"))
        assert places.where("id = back").count() == blocks


def test_text_finds_its_slots_without_a_list_of_all_slots(spark):
    """Only one row per source and per group of documents is looked up, so nothing that grows with the slots is broadcast."""
    docs = spark.createDataFrame([(i, prose(i, 300), "en", "ab"[i % 2], 0) for i in range(9)], DOCS)
    plan = mixing.mixed_text(spark, docs)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join " in line]
    assert len(joins) == 2 and not any("block" in line for line in joins)


def test_mix_counts_every_row(spark):
    rows = [(1, None, "en", "a", 0)] * 2 + [(None, "", "en", "a", 0)] * 2 + [(1, prose(1, 200), "en", None, 0)] * 2 + [(None, "x y", "en", "a", 0)]
    found = mixing.mix_shares(spark, spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(r.size for r in found) == [0, 0, 0, 0, 2, 200, 200]
    assert mixing.mix_shares(spark, spark.createDataFrame([], DOCS)).count() == 0


def test_mix_holds_rows_without_an_id_and_repeated_ids_once(spark):
    rows = [(i, prose(700 + k, 40 + k), "en", "a", 0) for k, i in enumerate([None, None, 1, 1, 1, 2])]
    mixed = mixing.mixed_text(spark, spark.createDataFrame(rows, DOCS)).orderBy("slot", "part").collect()
    assert sorted(w for r in mixed for w in r.text.split()) == sorted(w for r in rows for w in r[1].split())


def test_archives_return_what_was_written(spark):
    long = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 60
    pages = spark.createDataFrame([(1, "http://a", long), (2, None, long), (3, "x\r\ny", "short"), (4, "u", "short"), (5, "u", None)],
                                  "page_id long, url string, html string")
    path = new_work_dir(spark, "test-archive")
    warc.write_warc(pages, path)
    back = {r.record_id: r for r in warc.read_warc(spark, path).collect()}
    assert {k: (r.record_type, r.refers_to, r.payload and bytes(r.payload).decode()) for k, r in back.items()} == {
        "<urn:page:1>": ("revisit", "<urn:page:2>", None), "<urn:page:2>": ("response", None, long),
        "<urn:page:3>": ("response", None, "short"), "<urn:page:4>": ("response", None, "short"), "<urn:page:5>": ("response", None, b"")}
    assert warc.read_warc(spark, path).where("record_type = 'revisit'").count() == 1


def test_pages_without_an_id_are_archived(spark):
    long = "<p>text</p>" * 200
    path = new_work_dir(spark, "test-archive")
    spark.createDataFrame([(None, "u", long), (None, "u", long), (7, "u", long)], "page_id long, url string, html string") \
        .write.parquet(f"{path}/pages.parquet")
    found = sorted(map(str, warc.archived_pages(spark, path).select("page_id", "record_type", "refers_to").collect()))
    assert found == ["Row(page_id=7, record_type='response', refers_to=None)"] + ["Row(page_id=None, record_type='response', refers_to=None)"] * 2


def test_token_totals_follow_signed_batches(spark):
    kind = "doc_id long, source string, lang string, tokenizer string, n_tokens long"
    one = spark.createDataFrame([(1, "a", "en", "v1", 5), (2, "a", None, "v1", 7)], kind)
    revised = spark.createDataFrame([(1, "a", "en", "v1", 9)], kind)
    store = new_work_dir(spark, "test-totals")
    assert token_totals.apply_batch(spark, store, "1", added=one)
    assert token_totals.apply_batch(spark, store, "2", added=revised, removed=one)
    assert not token_totals.apply_batch(spark, store, "2", added=revised, removed=one)
    assert [tuple(r) for r in token_totals.token_totals(spark, store).collect()] == [("a", "en", "v1", 1, 9)]


def test_a_batch_of_counts_that_breaks_off_counts_for_nothing(spark, monkeypatch):
    rows = spark.createDataFrame([(1, None, "en", "v1", 5), (1, None, "en", "v1", None)], "doc_id long, source string, lang string, tokenizer string, n_tokens long")
    store = new_work_dir(spark, "test-totals")
    assert token_totals.token_totals(spark, store).count() == 0
    token_totals.apply_batch(spark, store, "1", added=rows)

    def killed(*args):
        raise KeyboardInterrupt
    with monkeypatch.context() as patched:
        patched.setattr(token_totals, "put_version", killed)
        with pytest.raises(KeyboardInterrupt):
            token_totals.apply_batch(spark, store, "2", removed=rows)
    assert [tuple(r) for r in token_totals.token_totals(spark, store).collect()] == [(None, "en", "v1", 2, 5)]


def test_labeller_finds_articles_in_unseen_layouts(spark):
    html = "".join(f"<p>{prose(i, 30)}</p>" for i in range(40))
    pages = spark.createDataFrame([(1, "u", f"<nav><a>x</a></nav><article>{html}</article>"), (2, "v", None)], "page_id long, url string, html string")
    labeller = extraction.train_labeller(pages)
    draw, other = np.random.default_rng(123), [prose(i, 25) for i in range(100, 160)]
    made = [blocks(extraction.training_page(other, draw)) for _ in range(200)]
    right = [b.keep == kept for page, labels in zip(made, labeller.label(made)) for b, kept in zip(page, labels)]
    assert np.mean(right) > 0.98
    texts = {r.page_id: r.text for r in extraction.extract_text(pages, labeller).collect()}
    assert texts == {1: "\n".join(prose(i, 30) for i in range(40)), 2: ""}

"""Operators for training data against brute force, round trips and odd rows."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cinerank.llm import near_duplicates, nearest, packing, quality_model, quality_rules, repeated_text, source_mix, token_counts, token_files, url_filter
from cinerank.llm.id_codec import decode_ids, encode_ids
from cinerank.llm.suffix_sort import repeated_starts
from cinerank.llm.tokens import encode_column, tokenizer_path

WORD = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: prose-like words, copies, near copies, and odd rows."""
    rng = np.random.default_rng(4)
    words = ["".join(rng.choice(list("abcdeé"), int(rng.integers(2, 8)))) for _ in range(400)]
    texts = [" ".join(rng.choice(words, int(rng.integers(60, 200)))) for _ in range(12)]
    near = texts[0].split()
    near[10] = "changed"
    texts += [texts[0], " ".join(near), texts[1], None, "", " \n ", "one", "x " * 300, "a\nb\na\n\nb"]
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "clash") for i, t in enumerate(texts)]
    rows += [(None, texts[2], "s0", "clash"), (3, texts[3], "s1", "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, mix string")


def test_rule_counts(docs):
    for row in quality_rules.rule_report(docs).join(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), "doc_id").collect():
        words = re.findall(WORD, row["text"] or "")
        windows = list(zip(words, words[1:], words[2:], strict=False))
        counts = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        lines = [x for x in (row["text"] or "").split("\n") if re.search(WORD, x)]
        assert (row["n_words"], row["word_chars"]) == (len(words), sum(map(len, words)))
        assert (row["n_repeat_words"], row["n_dup_lines"]) == (len(repeated), len(lines) - len(set(lines)))
        assert not (row["base_failed"] and row["kept"])


def test_long_clean_text_is_kept():
    """Made-up words in random order compress as well as 1 MB of German prose."""
    rng = np.random.default_rng(1)
    words = ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), int(rng.integers(2, 10)))) for _ in range(2000)]
    text = " ".join(rng.choice(words, 1 << 18))[: 1 << 20]
    judged = [quality_rules.judge(pa.array([t]), quality_rules.WordRules(), quality_rules.CompressionBands()).column("kept")[0].as_py() for t in (text, text[: 1 << 17] * 8)]
    assert judged == [True, False]


def test_mix_meets_budgets(docs):
    mixed = source_mix.mix_sources(docs, source_mix.word_count(F.col("text")), ["doc_id", "text"]).select("source", "mix.*").toPandas()
    assert len(mixed) == docs.count() and (mixed["taken"] <= 3 * mixed["size"]).all()
    for _, group in mixed.groupby("source", dropna=False):
        assert abs(group["taken"].sum() - group["target"].iloc[0]) <= 1
        assert group["size"].sum() == group["source_size"].iloc[0]
    out = source_mix.mixed_documents(docs)
    assert out.columns == docs.columns
    assert out.select(F.sum(source_mix.word_count(F.col("text")))).first()[0] == mixed["taken"].sum()


def test_packing_holds_every_id(docs):
    path = tokenizer_path("byte_bpe_50k.json")
    plain = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    pieces = packing.pack_documents(plain, path).toPandas()
    for row in plain.collect():
        own = pieces[pieces["doc_id"] == row["doc_id"]].sort_values("start")
        ids, _ = encode_column(path, pa.array([row["text"]], pa.string()), 0)
        assert b"".join(own["ids"]) == ids.astype("<u4").tobytes()
    loads = pieces.groupby("sequence_id")["length"].sum()
    assert loads.max() <= 1024 and sum(1024 - x for x in loads if x & (x - 1)) <= 128 * 8


def test_copies_and_near_copies_form_groups(docs):
    options = near_duplicates.NearDuplicateOptions(shingle=2)
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.duplicate_groups(docs, options=options).collect()}
    assert found[12] == found[13] == 0 and found[14] == 1 and found[None] is None
    assert all(found[i] == i for i in (*range(12), *range(15, 18)))
    kept = near_duplicates.without_near_duplicates(docs, options=options)
    assert kept.columns == docs.columns
    # One of each group stays, and the repeated row 3 and the copy without an id go.
    assert kept.count() == len({c for i, c in found.items() if i is not None})


@pytest.mark.parametrize("large_bucket", [1, 1 << 18])
def test_repeated_text_matches_all_strings(docs, monkeypatch, large_bucket):
    monkeypatch.setattr(repeated_text, "LARGE_BUCKET", large_bucket)
    length, rows = 80, docs.collect()
    texts = [(r["text"] or "").encode() for r in rows]
    counts = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    expected = []
    for row, text in zip(rows, texts, strict=True):
        covered = {i + k for i in range(len(text) - length + 1) if counts[text[i : i + length]] > 1 for k in range(length)}
        expected.append((str(row["doc_id"]), len(text), len(covered), sum(i - 1 not in covered for i in covered)))
    report = repeated_text.removal_report(docs, length=length)
    assert sorted((str(r["doc_id"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in report.collect()) == sorted(expected)


def test_suffix_sort_rejects_short_strings():
    with pytest.raises(ValueError):
        repeated_starts(np.zeros(100, np.uint8), np.arange(10), 20)


@pytest.mark.parametrize("top", [1, 300, 1 << 24])
def test_codec_round_trip(top):
    ids = np.random.default_rng(top).integers(0, top, 5000).astype(np.uint32)
    chunk = encode_ids(ids)
    assert np.array_equal(decode_ids(chunk), ids) and len(decode_ids(encode_ids(ids[:0]))) == 0
    with pytest.raises(ValueError):
        decode_ids(chunk[:16] + bytes([chunk[16] ^ 1]) + chunk[17:])


def test_codec_beats_zlib_on_its_own_blocks():
    ids = np.minimum(np.random.default_rng(2).zipf(1.2, 200_000), 49_000).astype(np.uint32)
    blocks = [ids[i : i + 2048].astype("<u4").tobytes() for i in range(0, len(ids), 2048)]
    chunk = encode_ids(ids, 2048)
    assert np.array_equal(decode_ids(chunk), ids)
    assert len(chunk) < 0.9 * sum(len(zlib.compress(b, 9)) for b in blocks)


def test_token_files_of_an_empty_table(spark, docs, scratch):
    token_files.write_token_files(docs.limit(0), f"{scratch}/none", tokenizer_path("word_bpe_49k.json"), end_id=2)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_token_files_read_back(spark, docs, scratch):
    path = tokenizer_path("word_bpe_49k.json")
    token_files.write_token_files(docs, f"{scratch}/files", path, end_id=2)
    rows = token_files.read_token_files(spark, f"{scratch}/files").orderBy("start").collect()
    assert len(rows) == docs.count() and [r["doc_id"] for r in rows[1:]] == sorted(r["doc_id"] for r in rows[1:])
    assert [r["start"] for r in rows] == [sum(r["n_tokens"] for r in rows[:i]) for i in range(len(rows))]
    ids, _ = encode_column(path, pa.array(["one"]), 2)
    assert zlib.crc32(next(r["ids"] for r in rows if r["doc_id"] == 18)) == zlib.crc32(ids.astype("<u4").tobytes())


def test_flat_files_give_token_counts(spark, docs, scratch):
    path = tokenizer_path("word_bpe_49k.json")
    token_counts.write_flat_files(docs.orderBy("doc_id", "text"), f"{scratch}/flat", path, token_counts.END_OF_TEXT)
    token_files.write_token_files(docs, f"{scratch}/files", path, token_counts.END_OF_TEXT)
    expected = [(r["start"], r["n_tokens"]) for r in token_files.read_token_files(spark, f"{scratch}/files").orderBy("start").collect()]
    for block_ids in (7, 1 << 20):
        rows = token_counts.count_tokens(spark, f"{scratch}/flat", token_counts.END_OF_TEXT, block_ids=block_ids).orderBy("position").collect()
        assert [r["position"] for r in rows] == list(range(docs.count()))
        assert [(r["start"], r["n_tokens"]) for r in rows] == expected
    in_text = int(encode_column(path, pa.array(["one"]))[0][0])
    with pytest.raises(Exception, match="stands for text"):
        token_counts.write_flat_files(docs.where("text = 'one'"), f"{scratch}/clash", path, in_text)


@pytest.mark.parametrize("end_id", [0, 200])
def test_token_counts_across_files(spark, scratch, end_id):
    for name, ids in {"9": [5, 5, end_id, 7], "10": [256, 512], "11": [8, end_id, end_id, 6]}.items():
        np.array(ids, "<u2").tofile(f"{scratch}/part-{name}")
    rows = token_counts.count_tokens(spark, scratch, end_id, block_ids=3).orderBy("position").collect()
    assert [tuple(r) for r in rows] == [(0, 0, 3), (1, 3, 5), (2, 8, 1), (3, 9, 1)]


def test_neighbours_recall(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(600, 32)).round(3)
    odd = [(600, None), (601, [0.0] * 32), (602, [float("nan")] * 32), (620, [1.0])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    found = nearest.nearest_rows(table, k=10).toPandas()
    hits = 0
    for q in range(0, 600, 20):
        score = vectors @ vectors[q]
        score[q] = -np.inf
        hits += len(set(np.argsort(-score)[:10]) & set(found[found["query_id"] == q]["vec_id"]))
    assert hits >= 0.9 * 300 and len(found) == 300


@pytest.mark.parametrize(("rows", "copies"), [(5, 1), (25, 1), (40, 1), (500, 18)])
def test_small_tables_give_all_neighbours(rows, copies):
    vectors = np.random.default_rng(rows).normal(size=(rows, 64))
    vectors[:copies] = vectors[0]
    ids = np.arange(rows)
    found = nearest.best_matches(ids, vectors, ids, vectors, 20, nearest.ForestOptions())
    assert np.bincount(found[0].astype(int), minlength=rows).tolist() == [min(20, rows - 1)] * rows


def test_url_rules_and_learned_verdicts(spark):
    rows = [(1, None), (2, "no scheme"), (3, "http://A.Example.ORG/es/1?x"), (4, "https://bestcasino.net/a"), (5, "http://x.org/b"), (6, "http://quiet.net/a")]
    pages = spark.createDataFrame([(i, u, "<p>best casino games best casino quiet quiet</p>") for i, u in rows], "page_id long, url string, html string")
    found = {r["page_id"]: (r["host"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages).collect()}
    assert found[1] == found[2] == ("", None, "allow")
    assert found[3] == ("a.example.org", "example.org/es/", "block") and found[5] == ("x.org", "org/", "allow")
    assert found[4][2] == "block" and found[6][2] == "allow"


def test_rule_path_ends_with_its_folder(spark):
    pages = spark.createDataFrame([(1, "http://a.com/free-spins"), (2, "http://a.com/fr/1")], "page_id long, url string")
    rules = {r["page_id"]: r["rule"] for r in url_filter.judge_urls(pages.withColumn("html", F.lit("")).cache()).collect()}
    assert rules == {1: None, 2: "com/fr/"}


def test_block_examples_from_plurals_and_texts(spark):
    """Made-up pages: hosts named by plurals, and one that only its text gives away."""
    plain, slots = "<p>free cheap bets pills lucky spin garden news</p>", "<p>casino poker jackpot bonus</p>"
    rows = [(1, "http://free-bets.net/a", plain), (2, "http://cheap-pills.net/a", plain), (3, "http://lucky-spin.net/a", slots), (4, "http://lucky-spin.net/b", slots)]
    rows += [(i, f"http://garden-news.net/{chr(92 + i)}", plain) for i in range(5, 12)]
    found = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"] for r in found if r["verdict"] == "block"} == {1, 2, 3, 4}


def test_quality_scores_on_held_out_labels(spark, sf01):
    scores = quality_model.document_quality_scores(spark, sf01)
    both = scores.where("held_out").join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id")
    assert both.select(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] >= 0.95


def test_empty_tables(docs):
    none = docs.limit(0)
    tables = [quality_rules.rule_report(none), source_mix.mixed_documents(none), packing.pack_documents(none, tokenizer_path("byte_bpe_50k.json")), near_duplicates.duplicate_groups(none), repeated_text.removal_report(none)]
    assert [t.count() for t in tables] == [0] * 5

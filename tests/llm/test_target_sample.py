import hashlib
import math
import re
import zlib

from pyspark.sql import functions as F

from cinerank.llm import target_sample as T
from cinerank.llm.tables import written

WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def buckets(text):
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORDS.findall(folded)
    return len(words), [zlib.crc32(x.encode()) % 10_000 for x in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def expected_ranks(docs, target, min_words=20, percent=25):
    """(id, n_features, weight, score, rank) of each document, counted feature by feature."""
    s, t, out = [0] * 10_000, [0] * 10_000, []
    for texts, counts in ((docs, s), (target, t)):
        for _, text in texts:
            for b in buckets(text)[1]:
                counts[b] += 1
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + 10_000) / ((a + 1) * (sum(t) + 10_000)))) for a, b in zip(s, t)]
    for i, text in docs:
        n_words, found = buckets(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        out.append((i, n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    fit = sorted((r for r in out if r[1] >= min_words), key=lambda r: (-r[4], r[0] is not None, r[0] or 0))
    rank = {r[0]: k + 1 for k, r in enumerate(fit[: percent * len(fit) // 100])}
    return sorted(((i, n, w, score, rank.get(i)) for i, _, n, w, score in out), key=str)


def ranks(spark, docs, target):
    docs = spark.createDataFrame([(*row, "x") for row in docs], "doc_id long, text string, score string")
    target = spark.createDataFrame(target, "item_id long, text string")
    scored = written(T.scored_documents(docs, target), "scored")
    return sorted(map(tuple, T.ranked(scored).select("doc_id", "n_features", "weight", "score", "rank").collect()), key=str)


def test_ranks_match_a_count_of_every_feature(spark):
    docs = [(i, " ".join(f"Wort{(i * k) % 17} über-{k % (i % 5 + 1)}" for k in range(i % 40))) for i in range(200)]
    docs += [(200, None), (201, ""), (202, "é" * 300 + " x" * 30), (None, "same words " * 20)]
    target = [(0, "wort1 über 0 wort2"), (1, None), (2, "wort1 über 0")]
    assert ranks(spark, docs, target) == expected_ranks(docs, target)


def test_few_or_no_documents(spark):
    assert ranks(spark, [], [(0, "a")]) == []
    assert [r[-1] for r in ranks(spark, [(1, "a " * 30), (2, "b " * 30)], [])] == [None, None]


def test_repeated_rows_fill_the_draw_exactly(spark):
    docs = [(i % 3, "the same text of six words " * 5) for i in range(40)]
    assert sorted(r[-1] for r in ranks(spark, docs, [(0, "text")]) if r[-1]) == list(range(1, 11))


def test_a_cutoff_within_a_heap_of_equal_scores(spark):
    scored = spark.range(5_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 4_000, 7).otherwise(F.col("id")).cast("long").alias("score"))
    last = T.cutoff(scored, 1_500)
    assert (last["score"], last["doc_id"]) == (7, 499)


def test_the_draw_prefers_documents_like_the_target(spark):
    docs = [(i, ("film actor scene plot " if i % 2 else "goal match team score ") * 10) for i in range(400)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    target = spark.createDataFrame([(0, "film scene actor plot " * 5_000)], "item_id long, text string")
    drawn = T.resampled_documents(docs, target)
    assert drawn.columns == docs.columns and drawn.count() == 100
    assert drawn.where("doc_id % 2 = 1").count() > 90

"""Rows and ids that repeat, and token ids against the tokenizer itself."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cinerank.llm import near_duplicates, repeated_text
from cinerank.llm.tokens import WordEncoder, tokenizer_path


def removed(texts, length):
    """Bytes that a string standing twice covers, for each text."""
    seen = Counter()
    for text, n in Counter(texts).items():
        for i in range(len(text) - length + 1):
            seen[text[i : i + length]] += n
    return {t: len({i + k for i in range(len(t) - length + 1) if seen[t[i : i + length]] > 1 for k in range(length)}) for t in set(texts)}


@pytest.mark.parametrize("large_bucket", [1 << 10, 1 << 18])
def test_many_equal_rows_are_copies(spark, monkeypatch, large_bucket):
    monkeypatch.setattr(repeated_text, "LARGE_BUCKET", large_bucket)
    words = np.random.default_rng(1).choice(["ab", "cde", "fghi", "jk", "lmnop"], 200)
    phrase, rest = " ".join(words[:60]), " ".join(words[60:])
    rows = [(1, f"{phrase} {rest}")] * 6_000 + [(2, f"other words {phrase} and an end of its own"), (3, "nothing of the kind " + rest[:50])]
    report = repeated_text.removal_report(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), length=100)
    covered = removed([t for _, t in rows], 100)
    expected = Counter((i, covered[t]) for i, t in rows)
    assert Counter((r["doc_id"], r["n_removed"]) for r in report.collect()) == expected


def test_texts_that_share_an_id_are_judged_alone(spark):
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in "abcd"]
    rows = [(1, texts[0]), (1, texts[1]), (1, texts[1]), (2, texts[1] + " more"), (None, texts[2]), (None, texts[3]), (3, None), (3, "")]
    kept = near_duplicates.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    left = [r["text"] for r in kept.collect()]
    assert kept.columns == ["doc_id", "text"]
    assert sorted(t.split()[0] for t in left if t) == ["a0", "b0", "c0", "d0"]


def test_groups_match_all_pairs(spark):
    """Made-up texts of shared words, so that many pairs lie near the limit of 80 %."""
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(40)]
    texts = []
    for i in range(120):
        text = words[:]
        for k in rng.choice(40, i % 6, replace=False):
            text[k] = f"x{int(rng.integers(4))}"
        texts.append(" ".join(text[i % 3 :]))
    sets = [{*zip(w := re.findall(r"[^\x20\x09-\x0D]+", t), w[1:])} for t in texts]
    group = list(range(120))
    for a in range(120):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for large_bucket in (8, 1 << 12):
        options = near_duplicates.NearDuplicateOptions(shingle=2, large_bucket=large_bucket)
        found = {r["doc_id"]: r["component_id"] for r in near_duplicates.duplicate_groups(docs, options=options).collect()}
        assert [found[i] for i in range(120)] == group


TEXTS = ["one two  three\n\nfour", " a b", "x" * 50, "don't stop, 12 34!", "a b 　 c", None, "", "é è\tü ", "stop <|endoftext|> here<|endoftext|>", "many words " * 30]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("as_text", [False, True])
def test_ids_are_the_tokenizers_own(name, as_text):
    path = tokenizer_path(name)
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = as_text
    encoder = WordEncoder(path, max_words=20, specials_as_text=as_text)
    for turn in range(4):
        texts = TEXTS[turn:] + [f"new{turn} word{turn} two"]
        ids, at = encoder.encode(texts, 7)
        for i, text in enumerate(texts):
            assert ids[at[i] : at[i + 1]].tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 7]
    assert len(encoder.known) < 80 and pa.array(ids).type == pa.uint32()

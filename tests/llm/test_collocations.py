"""Phrase mining against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from servstar.llm import collocations

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_collocations(rows, threshold, most):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(FOLD)):
            words = [word for word in re.split("[ \t]+", piece) if word]
            total[lang or "und"] += len(words)
            for n in range(1, 6):
                for i in range(len(words) - n + 1):
                    counts[lang or "und"][tuple(words[i:i + n])] += 1
    out = set()
    for lang, found in counts.items():
        frequent = {phrase: a for phrase, a in found.items() if a >= threshold and len(phrase) > 1}
        inside = {longer[i:j] for longer, a in frequent.items() for i in range(len(longer))
                  for j in range(i + 2, len(longer) + 1) if j - i < len(longer) and a >= found[longer[i:j]]}
        ranked = []
        for phrase, a in frequent.items():
            if phrase not in inside:
                score, cut = min((1000 * a * total[lang] // (found[phrase[:k]] * found[phrase[k:]]), k)
                                 for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), found[phrase[:cut]], found[phrase[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:most], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return out


def made_up_texts():
    pick = random.Random(4)
    words = ["New", "york", "city", "é", "ÉTÉ", "a", "b", "the", "of", " x", "日本"]
    rows = [("".join(pick.choice(words) + pick.choice([" ", "  ", "\t", " ", ", ", "\n", ". "]) for _ in range(300)),
             pick.choice(["en", "fr", None])) for _ in range(30)]
    return rows + [(None, "en"), ("", "en"), ("a a a a a a", "de"), ("new york city " * 5000, "en"), ("...", None)] + rows[:3]


def test_phrases_match_a_plain_count(spark):
    rows = made_up_texts()
    table = spark.createDataFrame([(text, lang, 1, "x") for text, lang in rows], "text string, lang string, n int, phrase string")
    got = collocations.collocations(table, threshold=20, most=25).collect()
    assert {tuple(row) for row in got} == plain_collocations(rows, 20, 25) and len(got) > 25


def test_text_is_cut_into_runs_without_losing_phrases(spark, monkeypatch):
    rows = made_up_texts()
    monkeypatch.setattr(collocations, "RUN_BYTES", 700)
    texts = spark.createDataFrame(rows, "text string, lang string").toArrow().combine_chunks().to_batches()
    runs = list(collocations._runs(texts))
    assert len(runs) > 50
    assert sum(len(run.tokens) for run in runs) == sum(
        len([w for w in re.split("[ \t.,;:!?\n-\r]+", text or "") if w]) for text, _ in rows)


def test_no_texts(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_summary_keeps_every_frequent_key():
    pick = np.random.default_rng(1)
    keys = np.concatenate([np.repeat(np.arange(300, dtype=np.uint32), 100), pick.integers(1000, 2 ** 32, 400_000).astype(np.uint32)])
    pick.shuffle(keys)
    summary = collocations.Summary(len(keys), 100)
    for part in np.array_split(keys, 50):
        summary.add(*np.unique(part, return_counts=True))
        summary._merge()
    assert len(summary.keys) <= summary.capacity < len(np.unique(keys)) and summary.taken < 100
    assert set(range(300)) <= set(summary.frequent().tolist())


def test_counts_of_equal_phrases_are_added_up_before_they_are_sent():
    batch = pa.RecordBatch.from_pylist([{"lang": "it", "phrase": f"la casa {i}", "words": 3, "n": i + 1} for i in range(4)])
    sent = list(collocations.added_up([batch] * 50, most=10))
    assert sum(b.num_rows for b in sent) == 4
    different = [batch.set_column(1, "phrase", pa.array([f"{k} {i}" for i in range(4)])) for k in range(50)]
    sent = [row for b in collocations.added_up(different * 2, most=10) for row in b.to_pylist()]
    assert len({row["phrase"] for row in sent}) == 200 and sum(row["n"] for row in sent) == 2 * 50 * 10

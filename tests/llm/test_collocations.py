"""Phrases against plain counting, on texts made up for the test."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from stocktake.llm import collocations as co

SCHEMA = "doc_id long, lang string, text string, phrase string, n long, count string, share int"


def plain(rows, most):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for length in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + length]) for i in range(len(words) - length + 1))
    expected = []
    for lang, found in counts.items():
        frequent = {phrase: a for phrase, a in found.items() if len(phrase) > 1 and a >= 10}
        covered = {inner for phrase, a in frequent.items() if len(phrase) == 3 for inner in (phrase[:2], phrase[1:])
                   if 100 * a >= 50 * found[inner]}
        rows = []
        for phrase, a in frequent.items():
            if phrase not in covered:
                score, _, left, right = min((1000000 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k,
                                             found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase)))
                rows.append((-score, -a, " ".join(phrase).encode(), left, right))
        expected += [(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
                     for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:most], 1)]
    return sorted(expected)


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(11)
    chances = 1 / np.arange(1, 61)
    words = np.array([*"abcdefghijklmnopqrstuvwxyz", "Ärger", "été", "é", "🙂", *(f"w{i}" for i in range(30))])
    marks = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\r\n", "! ", " "]
    found = [("en", None), ("en", ""), (None, "One two. " * 30), ("und", "one TWO " * 9), ("de", " \n ")]
    for i in range(300):
        picked = random.choice(words, random.integers(1, 200), p=chances / chances.sum())
        text = "".join(word + random.choice(marks) for word in picked)
        found.append((["en", "en", "de", None][i % 4], text + " New York City" * (i % 3)))
    return found


@pytest.mark.parametrize("most", [15, 2000])
def test_collocations_match_plain_counting(spark, rows, most):
    docs = spark.createDataFrame([(1, lang, text, "clash", 1, "clash", 1) for lang, text in rows], SCHEMA).repartition(5)
    assert sorted(map(tuple, co.collocations(docs, most).collect())) == plain(rows, most)


def test_full_tries_hand_over_branches(rows, monkeypatch):
    import pyarrow as pa

    for name, value in {"MOST_ENTRIES": 300, "BURST_ENTRIES": 20, "CHUNK": 50, "RUN_ROWS": 40, "MOST_TRIE_WORDS": 60}.items():
        monkeypatch.setattr(co, name, value)
    batch = pa.RecordBatch.from_pydict({"lang": [lang or "und" for lang, _ in rows], "text": [text or "" for _, text in rows]})
    for length in (1, 2, 3):
        counts, found = co.TaskCounts(length), Counter()
        runs = []
        for texts in co.batch_words(batch):
            starts = texts.phrase_starts(length)
            for at in range(0, len(starts), co.CHUNK):
                counts.add(texts, starts[at:at + co.CHUNK])
                runs += counts.runs()
        runs += counts.runs(last=True)
        assert len(runs) > 5
        for run in runs:
            for row in run.to_pylist():
                found[row["lang"], row["phrase"]] += row["count"]
        expected = Counter()
        for lang, text in rows:
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
                words = re.findall(r"[^\x20\x09]+", piece)
                expected.update((lang or "und", " ".join(words[i:i + length])) for i in range(len(words) - length + 1))
        assert found == expected


def test_no_rows(spark):
    assert co.collocations(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 123_456_789_012, 234_567_890_123, 345_678_901_234
    phrases = spark.createDataFrame([("en", "x y", a)], "lang string, phrase string, a long")
    counts = spark.createDataFrame([("en", "x", left), ("en", "y", right)], "lang string, phrase string, count long")
    assert co._scored(phrases, counts).first().score == 1_000_000 * a * a // (left * right)


def test_documents(spark, odd):
    texts = [(r.lang, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    assert sorted(map(tuple, co.document_collocations(spark, odd).collect())) == plain(texts, 2000)


def test_short_hashes_hold_every_frequent_phrase(rows, monkeypatch):
    import pandas as pd
    import pyarrow as pa

    monkeypatch.setattr(co, "HASHES", 700)
    batch = pa.RecordBatch.from_pydict({"lang": [lang or "und" for lang, _ in rows], "text": [text or "" for _, text in rows]})
    hashes, runs, expected = co.TaskHashes(8), [], Counter()
    for texts in co.batch_words(batch):
        for length in (1, 2, 3):
            expected.update(co.phrase_keys(texts.phrase_hashes(length)[texts.phrase_starts(length)], 8).tolist())
        hashes.add(texts)
        runs += hashes.runs()
    runs += hashes.runs(last=True)
    held = pd.concat([run.to_pandas() for run in runs])
    found = pd.concat([co._frequent_keys(own) for _, own in held.groupby("range")])
    assert sorted(found["key"]) == sorted(key for key, count in expected.items() if count >= 10)

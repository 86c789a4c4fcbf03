"""Distances between sources against a plain computation in whole numbers."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tickvault.llm import divergence

# Invented texts.
DOCS = [
    ("en", "a", "The cat, the DOG and the Straße"),
    ("en", "a", "the cat again"),
    ("en", "b", "the dog; a dog's dog ÉCOLE école"),
    ("en", "b", "the dog; a dog's dog ÉCOLE école"),
    ("en", None, "the cat sat 12 times"),
    ("en", "empty", None),
    ("en", "", "straße the"),
    ("de", "a", "nur hier"),
    ("de", "b", "dort"),
    (None, "a", "the cat the cat"),
    (None, "a", "the cat"),
    ("fr", "only", ""),
]


def plain_result(docs, least_documents, top):
    counts, groups, seen = defaultdict(Counter), set(), defaultdict(Counter)
    for lang, source, text in docs:
        lang, source = lang or "", source or ""
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        groups.add((lang, source))
        counts[lang, source].update(terms)
        seen[lang].update({*terms})
    rows = set()
    for lang, source in groups:
        kept = [t for t, n in seen[lang].items() if n >= least_documents]
        others = sorted(s for l, s in groups if l == lang)

        def shares(of):
            count = {t: sum(counts[lang, s][t] for s in of) for t in kept}
            total = sum(count.values())
            return {t: 1 + 10**9 * (n + 5) // (total + 5 * len(kept)) for t, n in count.items()}

        own, whole = shares([source]), shares(others)
        pairs = [(s, sum(abs(own[t] - q) for t, q in shares([s]).items())) for s in others if s != source]
        terms = [(t, own[t] - whole[t]) for t in kept if counts[lang, source][t] and own[t] > whole[t]]
        order = lambda item: (-item[1], item[0].encode())
        rows |= {(lang, source, "pair", *item, i) for i, item in enumerate(sorted(pairs, key=order), 1)}
        rows |= {(lang, source, "term", *item, i) for i, item in enumerate(sorted(terms, key=order)[:top], 1)}
    return rows


@pytest.mark.parametrize("block", [1 << 22, 5])
def test_divergence_equals_a_plain_computation(spark, monkeypatch, block):
    monkeypatch.setattr(divergence, "BLOCK_COUNTS", block)
    docs = spark.createDataFrame([(*row, 1) for row in DOCS], "lang string, source string, text string, n int").repartition(3)
    found = divergence.source_divergence(docs, least_documents=2, top_terms=2).collect()
    assert {tuple(r) for r in found} == plain_result(DOCS, 2, 2)
    assert len(found) == len({tuple(r) for r in found})
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_counts_handed_on_in_parts_add_up(monkeypatch):
    columns = {"lang": ["en"] * 3, "source": ["a", "b", "a"], "text": ["one two one", "two", "three one"]}
    batch = pa.record_batch(columns)
    monkeypatch.setattr(divergence, "TERMS_HELD", 2)
    total = Counter()
    for part in divergence.count_terms(iter([batch])):
        for row in part.to_pylist():
            total[row["source"], row["term"]] += row["n"]
    assert +total == Counter({("a", "one"): 3, ("a", "two"): 1, ("a", "three"): 1, ("b", "two"): 1})


def test_divergence_of_the_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("lang", "source", "text")
    found = {tuple(r) for r in divergence.source_divergence(docs).collect()}
    assert found == plain_result([tuple(r) for r in docs.collect()], 30, 50)


def test_shares_stay_exact_beyond_64_bits():
    counts, total = [0, 10**12 + 7, 10**14], 3 * 10**14
    expected = [1 + 10**9 * (n + 5) // (total + 5 * 10**6) for n in counts]
    assert divergence.shares(np.array(counts), total, 10**6).tolist() == expected

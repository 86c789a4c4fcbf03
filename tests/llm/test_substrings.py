"""Removal of repeated byte strings against a plain search."""

from __future__ import annotations

import random
from itertools import groupby

import numpy as np
import pytest

from tickvault.llm import substrings

LENGTH = 50


def plain_removal(docs, length=LENGTH):
    """For each (doc_id, text): how many bytes go, in how many runs, and what stays."""
    order = lambda doc_id: float("inf") if doc_id is None else doc_id
    earliest = {}
    for doc_id, text in docs:
        data = (text or "").encode()
        for at in range(len(data) - length + 1):
            string = data[at : at + length]
            earliest[string] = min(earliest.get(string, float("inf")), order(doc_id))
    result = []
    for doc_id, text in docs:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            if earliest[data[at : at + length]] < order(doc_id):
                gone[at : at + length] = b"\1" * length
        kept = bytes(b for b, g in zip(data, gone) if not g)
        result.append((doc_id, len(data), sum(gone), sum(g for g, _ in groupby(gone)), kept))
    return sorted(result, key=repr)


def made_up_docs():
    """Random texts that copy passages, and whole texts, from one another."""
    draw = random.Random(7)
    words = ["the", "Haus", "é", "日本", "of", "a", "blé", "and", "x" * 30, "\n", "1.2"]
    texts = []
    for _ in range(60):
        text = " ".join(draw.choice(words) + draw.choice("abc") for _ in range(draw.choice([3, 20, 90])))
        if texts and draw.random() < 0.7:
            other = draw.choice(texts)
            start = draw.randrange(len(other) + 1)
            text = text[:40] + other[start : start + draw.choice([20, 48, 50, 52, 90, 300])] + text[40:]
        texts.append(draw.choice(texts) if texts and draw.random() < 0.15 else text)
    texts += [None, "", "short", "a" * 49, "a" * 50, "a" * 500, "a" * 51, "ab" * 200, "b" + "ab" * 50]
    ids = [*range(len(texts))]
    draw.shuffle(ids)
    rows = [*zip(ids, texts)]
    # Rows without an id, a repeated row, and two texts under one id.
    return rows + [(None, texts[3]), (None, texts[3] + "!"), (None, "new " * 40), (None, "new " * 40), rows[5], (7, texts[9] + " more")]


@pytest.fixture(scope="module")
def docs():
    return made_up_docs()


def result_of(frame):
    return sorted(((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in frame.collect()), key=repr)


@pytest.mark.parametrize("part", [1 << 23, 700])
def test_removal_equals_a_plain_search(spark, docs, monkeypatch, part):
    monkeypatch.setattr(substrings, "BUCKET_BYTES", part)
    monkeypatch.setattr(substrings, "RANGE_BYTES", part)
    frame = spark.createDataFrame([(*row, 1, b"x") for row in docs], "doc_id long, text string, runs int, packed binary").repartition(5)
    assert result_of(substrings.remove_repeated_strings(frame)) == plain_removal(docs)
    kept = substrings.remove_repeated_strings(frame, carry=["doc_id", "runs", "packed"])
    assert kept.where("runs = 1 and packed = X'78'").count() == len(docs)
    assert substrings.remove_repeated_strings(frame.limit(0)).count() == 0


def test_equal_strings_are_grouped_at_any_place(monkeypatch):
    data = np.frombuffer(b"abcdefghijklmnopqrstuvwxyz" * 9 + b"!" + b"abcdefghijklmnopqrstuvwxyz" * 5, np.uint8)
    starts = np.arange(len(data) - LENGTH + 1)
    groups = substrings.groups_of_strings(data, starts, LENGTH)
    strings = [data[at : at + LENGTH].tobytes() for at in starts]
    assert len({*zip(groups.tolist(), strings)}) == len({*groups.tolist()}) == len({*strings})


def test_anchors_cover_every_string_once_in_slices(monkeypatch):
    monkeypatch.setattr(substrings, "SLICE_BYTES", 64)
    data, starts = substrings.joined([b"x" * 49, bytes(range(200)), b"", b"y" * 50])
    served = [range(a, b + 1) for *_, first, last in substrings.anchors_of(data, starts, LENGTH) for a, b in zip(first, last)]
    assert sorted(place for run in served for place in run) == [*range(49, 49 + 151), 249]


def test_removal_from_the_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("doc_id % 3 = 0").select("doc_id", "text")
    assert result_of(substrings.remove_repeated_strings(docs)) == plain_removal([tuple(r) for r in docs.collect()])

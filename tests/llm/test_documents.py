"""Operators on document texts against plain statements of what they compute."""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from tickvault.llm import bpe, contamination, identifiers, language, packing, repeats, simhash

# Invented texts; the identifiers in them belong to nobody.
PASSAGE = " ".join(f"word{i}" for i in range(30))
TEXTS = [
    None,
    "",
    " \t\n",
    "Short",
    f"Before {PASSAGE} after",
    f"Other start {PASSAGE} other end",
    f"Other start {PASSAGE} other end",
    "again and " * 40,
    "x" * 30_000,
    "Σας ΟΔΟΣ İstanbul don't <|endoftext|> a\x1cb\xa0c ½ 🎉 日本語",
    "mail a.b@c-d.org,e@f.g 1.2.3.4 999.1.1.1 4111 1111 1111 1111 +1 (456) 555-2186 🎉 x@y.z_q@r.s",
    "1.2.3.4.5.6.7.8 " + "7" * 30 + " 1-2--3 @ a@b +12 4111-1111-1111-1112",
]
ITEMS = [(1, PASSAGE), (2, "SHORT"), (3, None), (4, ""), (None, "Short"), (1, PASSAGE), (10, "after")]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, one row twice, and a column named like one of the results."""
    rows = [(i, text, "en", -1) for i, text in enumerate(TEXTS)] + [(5, TEXTS[5], "en", -1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def by_id(frame):
    return {row["doc_id"]: row for row in frame.collect()}


def test_encoding_equals_the_tokenizers_library(docs, empty):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))
    found = bpe.encode_documents(docs).collect()
    assert len(found) == len(TEXTS) + 1
    for row in found:
        ids = library.encode(TEXTS[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)
        assert row["n_tokens"] == len(ids)
    assert bpe.encode_documents(empty).count() == 0


def test_encoding_of_letters_that_grow_in_lower_case():
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE)
    library, encoder, draw = Tokenizer.from_file(path), bpe.Encoder(path), np.random.default_rng(1)
    for _ in range(3000):
        text = "".join(draw.choice([*"İIab ,ÅΣ\u0307\u0301\u0323\u094d\u0345"], 12))
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids, ascii(text)


def test_packing_takes_very_long_white_space(spark):
    texts = ["a" + " " * 2_000_000 + "b", "\n" * 1_200_000]
    tokens = packing.token_ids(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    encoding = packing.load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], packing.RANKS_FILE))
    assert [encoding.decode(np.frombuffer(r["ids"], "<u2").tolist()) for r in tokens] == texts
    assert packing.encode_text(encoding, "x" * 600_000 + " y") == encoding.encode_ordinary("x" * 600_000 + " y")


def test_carried_columns_may_have_any_name(docs):
    names = ["doc_id", "added", "component", "first_starts", "copy_number", "owner"]
    rows = docs.select("doc_id", "text", *(F.lit(name).alias(name) for name in names[1:]))
    for operator in (identifiers.find_identifiers, simhash.near_duplicates, repeats.remove_repeats):
        found = operator(rows, carry=names).collect()
        assert len(found) == len(TEXTS) + 1
        assert all(r["added"] == "added" and r["first_starts"] == "first_starts" for r in found)


def test_packing_loses_no_token(docs, empty):
    tokens = packing.token_ids(docs)
    whole = {r["doc_id"]: np.frombuffer(r["ids"], "<u2") for r in tokens.collect()}
    rebuilt = {doc_id: np.zeros(len(ids), "<u2") for doc_id, ids in whole.items()}
    total = 0
    for row in packing.pack_documents(tokens, row_tokens=64).collect():
        ids, places = (np.frombuffer(row[c], "<u2") for c in ("input_ids", "position_ids"))
        assert len(ids) == len(places) == 64
        ends = row["segment_ends"]
        total += ends[-1]
        for start, end, doc_id, offset in zip(ends, ends[1:], row["doc_ids"], row["doc_offsets"]):
            assert places[start:end].tolist() == [*range(end - start)]
            rebuilt[doc_id][offset : offset + end - start] = ids[start:end]
    assert all((rebuilt[i] == whole[i]).all() for i in whole)
    assert total == sum(map(len, whole.values())) + len(whole[5])
    assert packing.pack_documents(packing.token_ids(empty)).count() == 0


def test_packing_takes_the_best_fitting_row():
    rows = packing.pack([5, 7, 3, 10, 2, 3], 10)
    assert sorted(sum(end - start for _, start, end in row) for row in rows) == [10, 10, 10]


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_are_all_codes_within_reach(docs, empty, spark):
    codes = {i: slow_fingerprint(text) for i, text in enumerate(TEXTS)}
    group = {i: i for i in codes}
    for _ in codes:
        group = {i: min(group[j] for j in codes if (codes[i] ^ codes[j]).bit_count() <= 3) for i in codes}
    found = simhash.near_duplicates(docs)
    assert found.count() == len(TEXTS) + 1
    for doc_id, row in by_id(found).items():
        assert (row["code"] % (1 << 64), row["component_id"]) == (codes[doc_id], group[doc_id])
    assert simhash.near_duplicates(empty).count() == 0


def test_links_of_a_large_group_are_complete(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART_SIZE", 50)
    draw = np.random.default_rng(3)
    flips = np.bitwise_or.reduce(np.uint64(1) << draw.integers(0, 64, (400, 2)).astype(np.uint64), axis=1)
    codes = np.unique(np.concatenate([np.uint64(12345) ^ flips, draw.integers(0, 1 << 63, 200).astype(np.uint64)]))
    frame = spark.createDataFrame([(int(c),) for c in codes.view(np.int64)], "code long")
    links = simhash.fingerprint_links(frame).collect()
    root = {int(c): int(c) for c in codes.view(np.int64)}

    def find(c):
        while root[c] != c:
            c = root[c]
        return c

    for a, b in links:
        root[find(a)] = find(b)
    near = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 3
    label = np.arange(len(codes))
    while (lower := np.array([label[row].min() for row in near])).tolist() != label.tolist():
        label = lower
    assert len({find(int(c)) for c in codes.view(np.int64)}) == len({*label.tolist()})


def test_contamination_equals_a_plain_search(docs, empty, spark, monkeypatch):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    for block in (100_000, 5):  # in one block, and in several
        monkeypatch.setattr(contamination, "BLOCK_WORDS", block)
        found = by_id(contamination.mark_contamination(docs, items))
        covered = lambda i: sum(s["end"] - s["start"] for s in found[i]["hit_spans"])
        assert [covered(i) for i in range(8)] == [0, 0, 0, 1, 31, 30, 30, 0]
        assert [found[i]["hit_items"] for i in (3, 4, 5, 7)] == [[2], [1, 10], [1], []]
        assert found[0]["n_words"] == 0 and found[4]["n_words"] == 32
    assert contamination.mark_contamination(empty, items).count() == 0
    assert all(not r["hit_spans"] for r in contamination.mark_contamination(docs, items.limit(0)).collect())


def test_passages_of_items_without_an_id_are_hits(docs, spark):
    items = spark.createDataFrame([(None, PASSAGE), (10, "after")], "item_id long, text string")
    found = by_id(contamination.mark_contamination(docs, items))
    assert [len(found[i]["hit_spans"]) for i in (3, 4, 5)] == [0, 1, 1]
    assert [found[i]["hit_items"] for i in (4, 5)] == [[10], []]


def test_repeats_equal_a_plain_search(docs, empty):
    seen, expected = set(), {}
    for doc_id, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for start in range(len(words) - 19):
            window = tuple(words[start : start + 20])
            gone |= {*range(start, start + 20)} if window in seen else set()
            seen.add(window)
        expected[doc_id] = len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)
    found = repeats.remove_repeats(docs)
    assert found.count() == len(TEXTS) + 1
    assert {i: (r["n_words"], r["n_removed"], r["kept_text"]) for i, r in by_id(found).items()} == expected
    assert repeats.remove_repeats(empty).count() == 0


def test_repeats_among_documents_without_or_with_shared_ids(spark):
    # Made-up texts: copies without an id, two texts under one id, and one text under an id and under none.
    text = lambda start: " ".join(f"{start}{i}" for i in range(25))
    rows = [(None, text("a")), (None, text("a")), (None, text("a")), (None, text("b")), (None, text("c")), (1, text("c")), (1, text("d")), (2, text("d"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = repeats.remove_repeats(docs).where("kept_text <> ''").collect()
    assert repeats.remove_repeats(docs).count() == len(rows)
    assert sorted((r["doc_id"] or 0, r["kept_text"]) for r in found) == [(0, text("a")), (0, text("b")), (1, text("c")), (1, text("d"))]


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_spans(text):
    digits = lambda value: re.sub("[^0-9]", "", value)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: max(map(int, v.split("."))) <= 255),
        "card": (r"[0-9]([ -]?[0-9])+", lambda v: 12 <= len(digits(v)) <= 19 and luhn(digits(v))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
    }
    found = [
        (m.start(), order, m.end(), kind)
        for order, (kind, (pattern, valid)) in enumerate(rules.items())
        for m in re.finditer(pattern, text or "")
        if valid(m[0])
    ]
    return sorted(found)


def test_fixed_identifier_rules_equal_a_plain_search(docs, empty):
    found = identifiers.find_identifiers(docs)
    assert found.count() == len(TEXTS) + 1
    for doc_id, row in by_id(found).items():
        assert [tuple(s) for s in row["base"]] == plain_spans(TEXTS[doc_id])
    assert identifiers.find_identifiers(empty).count() == 0


def test_labels_of_known_phones_find_others_and_masks_cover_them(spark):
    # Made-up numbers: twenty in a known form, one in a form that only its label gives away.
    texts = [f"Call phone: +1 456 555 2{i:03d} today" for i in range(20)]
    texts += ["Write phone: 0171 5552 186 now", "Order number: 0171 5552 186 came", "plain words: nothing here"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = identifiers.find_identifiers(docs, ["doc_id", "text"])
    masked = found.select("doc_id", identifiers.mask(found["text"], found["spans"]).alias("text"))
    result = {i: r["text"] for i, r in by_id(masked).items()}
    assert result[0] == "Call phone: [PHONE] today"
    assert result[20] == "Write phone: [PHONE] now"
    assert result[22] == texts[22]


def test_words_before_known_phones_become_patterns(spark):
    # Made-up numbers and secrets; only the words in front of the last ones give them away.
    texts = [f"Please call me on +1 456 555 2{i:03d} today" for i in range(20)]
    texts += ["So call me on (0171) 555-2186, please", "Then call me on " + "a1" * 300, "Ordered on 20230105 by me"]
    docs = spark.createDataFrame([*enumerate(texts), (None, texts[20]), (20, texts[20])], "doc_id long, text string")
    found = identifiers.find_identifiers(docs, ["doc_id", "text"])
    masked = found.select("doc_id", "base", identifiers.mask(found["text"], found["spans"]).alias("text")).collect()
    texts_of = lambda i: [r["text"] for r in masked if r["doc_id"] == i]
    assert texts_of(20) == ["So call me on [PHONE], please"] * 2 and texts_of(None) == texts_of(20)[:1]
    assert texts_of(21) == ["Then call me on [PHONE]"]
    assert texts_of(22) == [texts[22]]
    assert not any(r["base"] for r in masked if r["doc_id"] in (None, 20, 21, 22))


def test_learned_identifiers_are_the_same_however_they_reach_the_texts(spark, monkeypatch):
    # Made-up numbers.
    texts = [f"phone: +1 456 555 2{i:03d}" for i in range(20)] + ["phone: 0171 5552186", None, ""]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    spans = lambda: {r["doc_id"]: r["spans"] for r in identifiers.find_identifiers(docs).collect()}
    sent = spans()
    monkeypatch.setattr(identifiers, "SPANS_SENT", 0)
    assert spans() == sent and len(sent[20]) == 1


def test_language_of_held_out_documents(spark, tables, docs, empty):
    table = spark.read.parquet(f"{tables}/documents.parquet")
    network = language.fit(table.where(~language.held_out()))
    found = language.identify_language(table.where(language.held_out()), network, ["doc_id", "lang"]).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) > 0.95 * len(found)
    odd = by_id(language.identify_language(docs, network))
    assert {odd[i]["lang_pred"] for i in (0, 1, 2)} == {language.UNDETERMINED}
    assert all(0 <= r["score"] <= 1 for r in odd.values())
    assert language.fit(empty) is None
    assert {r["lang_pred"] for r in language.identify_language(docs, None).collect()} == {language.UNDETERMINED}


def test_digests_follow_the_texts(spark, odd_tables):
    row = bpe.token_digests(spark, odd_tables).where("n_tokens = 0").first()
    assert row["ids_sha256"] == row["decoded_sha256"] == hashlib.sha256(b"").hexdigest()

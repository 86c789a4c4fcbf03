"""Page text, archives, nearest neighbours and the whole pipeline."""

from __future__ import annotations

import hashlib
import time
from base64 import b32encode

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

import corpus_pipeline
from tickvault.llm import html, neighbours, warc

PARAGRAPH = "This is the first part of the story and it has all the words that a reader will want to find in it."
PAGE = f"""<html><head><title>No</title><script>var a = "<p>no</p>";</script></head><body>
<header><h1>Site name</h1></header><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies on this page and you have to agree to that.</div>
<article><header><h1>The &amp; title</h1></header><p>{PARAGRAPH}<p>Short&nbsp; one.<br>More
<!-- no --><aside>{PARAGRAPH}</aside><ul><li><a href="/x">Read this as well</a></ul><div class="comments"><p>{PARAGRAPH}</div></article>
<form>Search</form><footer>{PARAGRAPH}</footer></body></html>"""


def test_main_text_of_a_page():
    assert html.main_text(PAGE) == f"The & title\n\n{PARAGRAPH}\n\nShort one. More"


def test_page_without_an_article_element():
    page = f"<div>Menu</div><div><a href=a>One link</a></div><p>{PARAGRAPH}</p><p>Short.</p><p>{PARAGRAPH}</p>"
    assert html.main_text(page).endswith(f"{PARAGRAPH}\n\nShort.\n\n{PARAGRAPH}")
    assert "link" not in html.main_text(page)


@pytest.mark.parametrize("page", [None, "", "<", "<p", "<script>x", "<!-- x", '<a href="', "</p></p>", "<p>" * 3000])
def test_broken_pages_have_no_text(page):
    assert html.main_text(page).strip("<p=\"ahref \n") == ""


def test_article_paragraphs_with_links_stay():
    linked = "See the full report of the commission."
    page = f"<article><p>{PARAGRAPH}</p><p>See the <a href=x>full report of the commission</a>.</p></article>"
    assert html.main_text(page) == f"{PARAGRAPH}\n\n{linked}"


def test_page_in_a_language_without_known_stop_words():
    # Made-up Russian text.
    russian = "Это обычный абзац страницы, в котором рассказано о погоде и о том, что будет завтра в городе и области."
    menu = "<div><a href=1>Первая страница</a> <a href=2>Вторая страница</a></div>"
    assert html.main_text(f"<body>{menu}<p>{russian}</p><p>{russian}</p>{menu}</body>") == f"{russian}\n\n{russian}"


@pytest.mark.parametrize("part", ["<a ", "<script ", "</b></div>", '<a ">', '">" <a ', "<div>", "<", "<!--", "<svg><"])
def test_broken_pages_take_time_in_proportion_to_their_length(part):
    def seconds(size):
        page = f"<p>{PARAGRAPH}</p>" + part * (size // len(part))
        start = time.process_time()
        html.main_text(page)
        html.main_text(page + ">")
        return time.process_time() - start

    # Sixteen times the length would take 256 times as long if it grew with the square.
    assert seconds(800_000) < 60 * max(seconds(50_000), 0.02)


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(3, "http://a/\r\nX: y", "same"), (1, None, "same"), (2, "http://b", "é" * 200_000), (4, "http://c", None), (5, "", ""), (3, "u", "same")]
    return spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)


def test_archives_give_every_page_back(spark, pages, scratch):
    folder = warc.new_folder(spark, "archives")
    index = warc.write_archives(pages, folder)
    found = sorted(warc.read_records(index, folder).collect(), key=lambda r: r["page_id"])
    assert [(r["page_id"], r["record_type"], r["refers_to"]) for r in found] == [
        (1, "response", None),
        (2, "response", None),
        (3, "revisit", 1),
        (3, "revisit", 1),
        (4, "response", None),
        (5, "revisit", 4),
    ]
    payload = ("é" * 200_000).encode()
    assert bytes(found[1]["payload"]) == payload
    assert found[1]["payload_digest"] == b32encode(hashlib.sha1(payload).digest()).decode()
    assert [r["payload_bytes"] for r in found] == [4, 400_000, 4, 4, 0, 0]
    one = warc.read_records(index.where("page_id = 2"), folder).collect()
    assert [r["page_id"] for r in one] == [2]
    assert warc.write_archives(pages.limit(0), folder).count() == 0


def test_a_bundle_is_an_ordinary_compressed_archive(spark, pages):
    folder = warc.new_folder(spark, "archives")
    bundle = warc.write_archives(pages.coalesce(1), folder).first()["bundle"]
    with open(f"{folder}/{bundle}", "rb") as file:
        text = zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
    assert text.count(b"WARC/1.1\r\n") == 6


def test_neighbours_have_exact_scores_and_high_recall(spark, tables):
    table = spark.read.parquet(f"{tables}/embeddings.parquet")
    found = neighbours.find_neighbours(table, F.col("vec_id") % 10 == 0).toPandas()
    rows = table.toPandas()
    vectors = np.stack(rows["embedding"]).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    place = {v: i for i, v in enumerate(rows["vec_id"])}
    hits = 0
    for query, group in found.groupby("query_id"):
        scores = vectors @ vectors[place[query]]
        assert np.allclose(group["score"], [scores[place[v]] for v in group["vec_id"]])
        scores[place[query]] = -2
        hits += len({*rows["vec_id"][np.argsort(-scores)[:5]]} & {*group["vec_id"]})
    assert hits >= 0.9 * len(found)


def test_neighbours_among_few_and_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [[1.0, 0.0], [2.0, 0.0], [1.0, 0.0], [-1.0, 0.0], None, [], [0.0, 0.0], [nan, 1.0], [inf, 1.0], [None, 1.0], [1.0, 0.0, 0.0]]
    table = spark.createDataFrame([*enumerate(vectors)], "vec_id long, embedding array<float>")
    found = neighbours.find_neighbours(table, F.col("vec_id").isin(0, 4, 6, 10)).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 3, -1.0)]
    assert neighbours.find_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_stages_keep_other_columns_and_documents_without_or_with_shared_ids(spark, odd_tables):
    # Made-up texts: five different ones, copies under another id and under none, and a repeated row.
    text = lambda start: " ".join(f"{start}{i}" for i in range(40))
    rows = [(None, text("a")), (None, text("b")), (1, text("c")), (1, text("d")), (2, text("e")), (2, text("e")), (3, text("e")), (None, text("c"))]
    docs = spark.createDataFrame(
        [(i, t, "en", "web", 7, 0.5, [1], "x") for i, t in rows],
        "doc_id long, text string, lang string, source string, n_words int, score double, spans array<int>, key string",
    )
    stages = dict(corpus_pipeline.STAGES)
    for name in [*stages][:-1]:
        kept = stages[name](spark, docs, odd_tables)
        assert kept.schema == docs.schema
        assert {(r["n_words"], r["score"], r["spans"][0], r["key"]) for r in kept.collect()} == {(7, 0.5, 1, "x")}
        if name == "near_duplicates":
            assert sorted((r["doc_id"] or 0, r["text"][0]) for r in kept.collect()) == [(0, "a"), (0, "b"), (1, "c"), (1, "d"), (2, "e")]
        else:
            assert kept.count() == len(rows)


def test_pipeline_keeps_clean_documents_and_columns(spark, odd_tables):
    docs = spark.read.parquet(f"{odd_tables}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    for name in [*stages][:-1]:
        kept = stages[name](spark, docs, odd_tables)
        assert kept.columns == docs.columns
        assert 0.5 * docs.count() < kept.count() <= docs.count()
    assert corpus_pipeline.run(spark, odd_tables).count() > 500

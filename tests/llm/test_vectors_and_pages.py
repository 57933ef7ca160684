"""Vector searches against brute force, and archive records read back; all rows are made up for these tests."""

from __future__ import annotations

import json
import time

import numpy as np
import pytest

from tripwire.llm import nearest_vectors, product_search, vector_blocks, web_archive


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(5)
    rows = [(i, draw.normal(size=8).round(1).tolist()) for i in range(600)]
    rows += [(i, rows[40][1]) for i in range(600, 700)]  # one vector many times
    rows += [(700, None), (720, [0.0] * 8), (740, [float("nan")] * 8), (760, [1.0] * 7 + [None]), (780, [])]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>"), dict(rows[:700]), rows[701]


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(vector_blocks, "VECTORS_PER_BLOCK", 150)
    monkeypatch.setattr(vector_blocks, "QUERIES_PER_BLOCK", 10)


def ranked(query_ids, scores_of, count):
    return {
        (q, rank + 1): pair[::-1]
        for q in query_ids
        for rank, pair in enumerate(sorted((s, v) for v, s in scores_of(q) if v != q)[:count])
    }


def test_nearest_vectors(vectors):
    table, rows, _ = vectors
    ids, matrix = np.array(list(rows)), np.array(list(rows.values()))
    distances = lambda q: zip(ids.tolist(), np.sqrt(((matrix - matrix[q]) ** 2).sum(axis=1)).tolist())
    found = nearest_vectors.nearest_vectors(table, "vec_id % 20 = 0", 7).collect()
    want = ranked(range(0, 700, 20), distances, 7)
    assert {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found} == want


def test_best_products(vectors):
    table, rows, zero = vectors
    rows = rows | dict([zero])
    ids, matrix = np.array(list(rows)), np.floor(64 * np.array(list(rows.values())))
    products = lambda q: zip(ids.tolist(), (-(matrix @ matrix[ids == q][0])).tolist())
    found = product_search.top_products(table, "vec_id % 20 = 0", 9).collect()
    want = ranked([*range(0, 700, 20), 720], products, 9)
    assert {(r["query_id"], r["rank"]): (r["vec_id"], -r["score"]) for r in found} == want


def test_fewer_candidates_than_asked_for(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0, 3.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in nearest_vectors.nearest_vectors(table, "vec_id = 0").collect()] == [(0, 1, 1, 1.0)]
    assert nearest_vectors.nearest_vectors(table.where("false"), "vec_id = 0").count() == 0
    assert product_search.top_products(table.where("false"), "vec_id = 0").count() == 0


def test_repeated_vector_ids(spark):
    rows = [(0, [1.0, 2.0]), (1, [9.0, 1.0]), (1, [3.0, 2.0]), (2, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    assert [tuple(r) for r in nearest_vectors.nearest_vectors(table, "vec_id = 0").orderBy("rank").collect()] == [(0, 1, 2, 1.0), (0, 2, 1, 2.0)]
    assert [tuple(r)[1:3] for r in product_search.top_products(table, "vec_id = 0").orderBy("rank").collect()] == [(1, 1), (2, 2)]


def test_archive_records(spark):
    page = "<title>A &amp; B</title><script>no()</script><p>One<br>two <b>three</b></p><a href='/x?a=1&amp;b=2'>go</a>"
    rows = [(1, "http://a.example/1", page), (2, None, None), (3, "http://a.example/3", "<!-- open <p>lost")]
    responses = web_archive.page_responses(
        spark.createDataFrame(rows, "page_id long, url string, html string"), "2026-01-01T00:00:00Z"
    )
    sources = {r["page_id"]: r["record_id"] for r in responses.collect()}
    records = web_archive.derivatives(responses).collect()
    assert len(records) == 6 and len({r["record_id"] for r in records}) == 6
    blocks = {}
    for r in records:
        head, _, rest = bytes(r["record"]).partition(b"\r\n\r\n")
        version, *fields = head.decode().split("\r\n")
        headers = dict(field.split(": ", 1) for field in fields if ": " in field)
        block, end = rest[: int(headers["Content-Length"])], rest[int(headers["Content-Length"]) :]
        assert version == "WARC/1.1" and end == b"\r\n\r\n"
        assert headers["WARC-Refers-To"] == sources[r["page_id"]] and headers["WARC-Block-Digest"] == web_archive.digest(block)
        blocks[r["page_id"], r["record_type"]] = block.decode()
    assert blocks[1, "conversion"] == "A & B\nOne\ntwo three\ngo"
    assert json.loads(blocks[1, "metadata"])["links"] == ["/x?a=1&b=2"]
    assert blocks[2, "conversion"] == blocks[3, "conversion"] == ""


def test_markup_in_pages():
    page = """<!DOCTYPE html><title>a > b</title><IMG alt="x > y">one<a title=" href=no" HREF = /1>two</a>
        <p class='<p>'>three < four<template><p>no</template><a name=x>five</a><a href>six</a> &lt;b&gt; <"""
    assert web_archive.read_page(page) == ("a > b\nonetwo\nthree < four fivesix <b> <", "a > b", ["/1", ""])


@pytest.mark.parametrize("tag", ["<title>", "<a ", "<a", "<!--", "<a href='", "<script>", "</", "<a b=c ' ", "<script ></scrip"])
def test_unclosed_tags_take_linear_time(tag):
    start = time.process_time()
    web_archive.read_page(tag * (1_000_000 // len(tag)))
    assert time.process_time() - start < 10  # seconds; work in proportion to the square takes many minutes

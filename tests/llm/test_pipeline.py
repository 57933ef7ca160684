"""The corpus pipeline on odd rows: nulls in every column, repeated rows and clashing column names.

All texts, ids and labels are made up for these tests.
"""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tripwire.llm import language_mixture, mixing, packing, passages

# The extra columns have names that the operators use for columns of their own.
EXTRA = ["copies", "rate", "tokens", "bits", "component_id", "chunk", "rest", "length", "total", "symbols", "later"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} int" for c in EXTRA)


def write(draw, words, n):
    return " ".join(draw.choices(words, k=n))


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(8)
    words = [f"{a}{b}{c}" for a in "bdgklm" for b in "aeiou" for c in ("rt", "ns", "lk", "p")]
    passage = write(draw, words, 60)
    texts = {i: write(draw, words, 80) for i in range(40)}
    texts |= {40: texts[3], 41: texts[3], 42: f"{texts[5]} {passage}", 43: f"{passage} {texts[6]}"}
    texts |= {i: write(draw, words, 60) + " vileone vilest" for i in range(50, 90)}  # made-up insults
    texts |= {90: None, 91: "", 92: " \n", 93: write(draw, words, 20_000)}
    made = [(i, t, "aa", "web", len(t or "")) for i, t in texts.items()]
    made += [made[7], (None, write(draw, words, 70), None, None, None), (None, write(draw, words, 75), None, None, None)]
    return [(*row, *range(len(EXTRA))) for row in made]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 4 != 0), int(i >= 50)) for i in [*range(0, 40), *range(50, 80)]]
    labels += [(None, 1, 0), (1000, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def ids(frame):
    return sorted((r["doc_id"] for r in frame.select("doc_id").collect()), key=lambda i: (i is None, i))


def test_toxic_documents_go(spark, docs, folder):
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    assert ids(kept) == [i for i in ids(docs) if i is None or not 50 <= i < 90]


def test_one_of_each_group_stays(spark, docs, folder):
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert kept.columns == docs.columns
    gone = {40, 41, 91, 92}  # copies of 3, and texts without words after the first one
    found = ids(kept)
    assert found == [*sorted({i for i in ids(docs) if i is not None} - gone), None, None]


def test_repeated_passages_go(spark, docs, folder):
    kept = corpus_pipeline.drop_repeated_passages(spark, docs, folder)
    assert kept.columns == docs.columns
    texts = {r["doc_id"]: r["text"] for r in kept.where("doc_id is not null").collect()}
    assert not {40, 41, 43} & texts.keys() and len(texts[42].split()) == 60
    assert ids(kept).count(7) == 1 and ids(kept).count(None) == 2


def test_kept_text_keeps_its_layout(spark, folder):
    passage = " ".join(f"w{i}" for i in range(25))
    made = [(1, f"def f():\n    return 1\n\n{passage}\n"), (2, f"\tone  two\n{passage}\n    three\n"), (3, " a\n\n b ")]
    kept = corpus_pipeline.drop_repeated_passages(spark, spark.createDataFrame(made, "doc_id long, text string"), folder)
    assert {r["doc_id"]: r["text"] for r in kept.collect()} == {1: made[0][1], 2: "\tone  two\n\n    three\n", 3: made[2][1]}


def test_every_document_stays_in_the_mix(spark, docs, folder):
    mixed = corpus_pipeline.mix_domains(spark, docs, folder)
    assert mixed.columns == docs.columns
    assert set(ids(mixed)) == set(ids(docs)) and ids(mixed).count(None) == 2


def test_whole_pipeline(spark, docs, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    found = {r["doc_id"] for r in packed}
    assert set(range(40)) <= found and not found & set(range(50, 90)) and None in found
    ends = {}
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 2048


def test_clashing_names(docs):
    models = language_mixture.learn_languages(docs)
    assert language_mixture.document_languages(docs, models).where("lang_pred = 'aa'").count() == docs.count() - 3
    labelled = docs.selectExpr("doc_id", "'a' as domain", "tokens", "symbols")
    assert mixing.mix(docs, labelled, {"a": 1.0, "b": 1.0}).count() == docs.count()
    packed = packing.pack(docs.selectExpr("doc_id", "length + 1 as length", "bits as offset", "rate as sequence_id"))
    assert packed.columns == ["doc_id", "length", "sequence_id", "offset"] and packed.count() == docs.count()


def test_copies_without_doc_id(spark, monkeypatch):
    monkeypatch.setattr(passages, "CHUNK_BYTES", 500)
    monkeypatch.setattr(passages, "BUCKET_BYTES", 500)
    shared = [" ".join(f"{c}{i}" for i in range(30)) for c in "abcd"]
    made = [(None, f"{text} {own}") for own in ("x", "y", "z") for text in shared] + [(1, shared[0])]
    kept = passages.remove_repeats(spark.createDataFrame(made, "doc_id long, text string")).collect()
    whole = [r["text"] for r in kept if r["n_removed"] == 0]
    assert len(whole) == 4 and {text[0] for text in whole} == set("abcd")
    assert sum(r["n_removed"] for r in kept) == 30 * (len(made) - 4)

"""What the corpus jobs return, against plain versions on a small folder of tables made up for this test."""

from __future__ import annotations

import hashlib
import random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.test_documents import plain_fingerprint
from tripwire.llm import jobs
from tripwire.llm.tokens import tokenizer_path


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(9)
    words = {"aa": ["kalo", "mika", "lomi"], "bb": ["ster", "gunhof", "hofs"]}  # made-up languages
    passage = " ".join(f"p{i}" for i in range(30))
    made = {i: " ".join(draw.choices(words["ab"[i % 2] * 2], k=90)) for i in range(120)}
    return made | {120: passage, 121: f"x {passage}\ty", 122: None, 123: "", 124: made[3], 125: "w " * 5_000}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, text, "ab"[i % 2] * 2) for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{folder}/documents.parquet")
    return folder


def test_languages(spark, folder, texts):
    found = {r["doc_id"]: r for r in jobs.predicted_languages(spark, folder).collect()}
    assert found.keys() == texts.keys()
    assert all(r["held_out"] == (crc32(str(i).encode()) % 3 == 1) and 0 <= r["score"] <= 1 for i, r in found.items())
    assert all(found[i]["lang_pred"] == "ab"[i % 2] * 2 for i in range(120)) and found[122]["lang_pred"] == "und"


def test_packed_ids(spark, folder, texts):
    plain, seen = Tokenizer.from_file(tokenizer_path()), dict.fromkeys(texts, 0)
    rows = sorted(jobs.packed_documents(spark, folder).collect(), key=lambda r: (r["doc_id"], r["piece"]))
    for r in rows:
        ids = np.array([*plain.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids, 0], "<u4")
        assert r["start"] == seen[r["doc_id"]] == 2048 * r["piece"]
        assert r["ids_crc32"] == crc32(ids[r["start"] : r["start"] + r["length"]].tobytes())
        seen[r["doc_id"]] += r["length"]
        assert seen[r["doc_id"]] <= len(ids) and (r["length"] == 2048 or seen[r["doc_id"]] == len(ids))
    assert all(seen.values())


def test_kept_words(spark, folder, texts):
    seen, found = set(), {r["doc_id"]: tuple(r)[1:] for r in jobs.documents_without_repeats(spark, folder).collect()}
    for doc_id, text in sorted(texts.items()):
        words, gone = (text or "").split(), set()
        for start in range(len(words) - 19):
            window = tuple(words[start : start + 20])
            gone |= set(range(start, start + 20)) if window in seen else set()
            seen.add(window)
        kept = " ".join(word for i, word in enumerate(words) if i not in gone)
        assert found[doc_id] == (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())


def test_fingerprint_digits(spark, folder, texts):
    found = {r["doc_id"]: r["fingerprint"] for r in jobs.similar_documents(spark, folder).collect()}
    assert found == {i: f"{plain_fingerprint(text):016x}" for i, text in texts.items()}

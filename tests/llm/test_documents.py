"""Document operators against brute force, on small texts made up for these tests."""

from __future__ import annotations

import random
import unicodedata

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from tripwire.llm import fingerprints, language_mixture, mixing, packing, passages, token_lengths, toxicity
from tripwire.llm.components import connected_components
from tripwire.llm.tokens import WordEncoder, tokenizer_path

SCHEMA = "doc_id long, text string, chunk string, rest int"  # two names that the operators use themselves


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", i) for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(draw.choices(words, k=45))
    made = [" ".join(draw.choices(words, k=draw.randint(1, 120))) for _ in range(60)]
    made += [f"{a} {passage}\n{b}" for a, b in zip(made[:15], made[15:30])] + made[:8]
    made += [None, "", " \n\t", "one", "x " * 70, "ß é 日本 " * 30, "Long " + " ".join(draw.choices(words, k=30_000))]
    return list(enumerate(made))


def test_repeated_windows_are_removed(spark, texts, monkeypatch):
    monkeypatch.setattr(passages, "CHUNK_BYTES", 20_000)
    monkeypatch.setattr(passages, "BUCKET_BYTES", 50_000)
    seen, want = set(), {}
    for doc_id, text in texts:
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for start in range(len(words) - 19):
            window = tuple(words[start : start + 20])
            if window in seen:
                gone[start : start + 20] = [True] * 20
            seen.add(window)
        want[doc_id] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    rows = passages.remove_repeats(frame(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in rows} == want
    assert all((r["chunk"], r["rest"]) == ("x", r["doc_id"]) for r in rows)


def test_of_repeated_rows_one_stays(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = passages.remove_repeats(frame(spark, [(1, text), (1, text)])).collect()
    assert sorted(r["n_removed"] for r in rows) == [0, 30]


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("piece", [1, 10, 300])
def test_long_texts_are_read_in_pieces(texts, piece, monkeypatch):
    monkeypatch.setattr(fingerprints, "PIECE", piece)
    for _, text in texts[:-1]:
        assert fingerprints.fingerprint(text, 3) == plain_fingerprint(text)


def test_near_duplicates(spark, texts):
    prints = {i: plain_fingerprint(t) for i, t in texts}
    smallest = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if smallest[b] < smallest[a] and (prints[a] ^ prints[b]).bit_count() <= 2:
                    smallest[a], changed = smallest[b], True
    rows = fingerprints.near_duplicates(frame(spark, texts)).collect()
    assert {r["doc_id"]: r["bits"] % 2**64 for r in rows} == prints
    assert {r["doc_id"]: r["component_id"] for r in rows} == smallest


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_bit_sliced_distances(radius):
    draw = np.random.default_rng(1)
    values = draw.integers(0, 2**63, 300, np.uint64)
    probe = int(values[7])
    for i in range(150):
        values[i] = probe ^ sum(1 << int(b) for b in draw.choice(64, i % 6, replace=False))
    near = fingerprints.within_radius(fingerprints.bit_planes(values), probe, radius)[: len(values)]
    assert near.tolist() == [(int(v) ^ probe).bit_count() <= radius for v in values]


def test_large_groups_of_close_fingerprints_connect(spark):
    values = [(0b1 << a | 0b1 << b,) for a in range(16) for b in range(16)]
    links = fingerprints.close_links(spark.createDataFrame(values, "bits long").distinct(), 2)
    assert len({r["root"] for r in connected_components(links).collect()}) == 1


def test_components_of_long_paths(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, 1001), (5, 5)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len(found) == 203
    assert len({found[i] for i in range(201)}) == 1 and found[1000] == found[1001] != found[0]


def test_ids_equal_the_tokenizer(texts):
    own, plain = WordEncoder(tokenizer_path()), Tokenizer.from_file(tokenizer_path())
    odd = ["<|endoftext|> a<|ENDOFTEXT|>b", "don't! isn't, it's.", "İI. ..., .!? a.'s!", "日本語。日本, 語!", "é, ﬁ. ß! ²."]
    for text in [*odd, *(t for _, t in texts if t)]:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_letters_that_become_marks():
    """Letters that the tokenizer splits into a letter and a mark, before each punctuation mark."""
    own, plain = WordEncoder(tokenizer_path()), Tokenizer.from_file(tokenizer_path())
    split = [c for c in map(chr, range(0x110000)) if c.isalpha() and not unicodedata.normalize("NFC", c).lower().isalpha()]
    assert "\u09df" in split and "\u0130" in split
    for text in [f"\u09b9{letter}{end}" for letter in split for end in (*".,;:!?", "!?", "")]:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_packing_places_every_piece(spark, texts):
    pieces = packing.token_pieces(frame(spark, texts), tokenizer_path(), capacity=256)
    rows = packing.pack(pieces, capacity=256).collect()
    encoder, ids, sequences = WordEncoder(tokenizer_path()), {}, {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == len(ids.get(r["doc_id"], b"")) // 4 and len(r["ids"]) == 4 * r["length"] <= 1024
        ids[r["doc_id"]] = ids.get(r["doc_id"], b"") + bytes(r["ids"])
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert ids == {i: encoder.encode(t) + bytes(4) for i, t in texts}
    for places in sequences.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 256
    assert len(sequences) <= 1.05 * sum(r["length"] for r in rows) / 256 + 1


def test_exact_complements_fill_sequences():
    plan = packing.plan_sequences({60: 5, 40: 5, 50: 1, 30: 1, 20: 1, 70: 2, 10: 6}, 100)
    assert all(sum(lengths) == 100 for lengths, _ in plan)
    assert sum(times for _, times in plan) == 8


def test_length_histogram_answers_limits(spark, texts):
    lengths = token_lengths.token_lengths(frame(spark, texts), tokenizer_path())
    plain = sorted(r["length"] for r in lengths.collect())
    histogram = token_lengths.length_histogram(lengths)
    for r in histogram.collect():
        assert r["truncated_tokens"] == sum(min(n, r["length"]) for n in plain)
        assert r["longer_documents"] == sum(n > r["length"] for n in plain)
    for r in token_lengths.at_limits(histogram, [7, 100, 10**6]).collect():
        assert r["kept_tokens"] == sum(min(n, r["context_limit"]) for n in plain)
        assert r["whole_documents"] == sum(n <= r["context_limit"] for n in plain)


def test_toxicity_on_unseen_documents(spark):
    draw = random.Random(2)
    rows = []
    for i in range(600):
        toxic, noisy = i % 5 == 0, i % 3 == 0
        words = draw.choices([f"word{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(300)], k=40)
        words += draw.choices(["vileone", "vileish", "vilest"], k=3) if toxic else []  # made-up insults
        rows.append((i, (" %%% " if noisy else " ").join(draw.sample(words, len(words))), int(noisy), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, noisy int, toxic int")
    docs = table.select("doc_id", "text").union(spark.createDataFrame([(900, None), (901, "")], "doc_id long, text string"))
    labels = table.where("doc_id < 400").select("doc_id", "noisy", "toxic")
    found = {r["doc_id"]: r for r in toxicity.toxicity(docs, labels, ["noisy", "toxic"]).collect()}
    assert len(found) == 602 and found[900]["p_toxic"] < 0.5 and found[901]["p_toxic"] < 0.5
    right = [(found[i]["p_toxic"] >= 0.5) == bool(toxic) for i, _, _, toxic in rows if i >= 400]
    assert sum(right) >= 0.98 * len(right)
    unlabelled = toxicity.toxicity(docs, labels.where("false"), ["noisy", "toxic"]).first()
    assert unlabelled["p_toxic"] == 0


def test_languages_and_mixtures(spark):
    draw = random.Random(3)
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["ster", "gun", "hof"], "cc": ["ñe", "quí", "za"]}  # made-up languages
    write = lambda lang, n: " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(n))
    rows = [(i, write(lang, 60), lang) for i in range(90) for lang in [list(parts)[i % 3]]]
    models = language_mixture.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(1, write("aa", 50)), (2, write("bb", 80) + " " + write("cc", 40)), (3, None), (4, "12 !?"), (5, "")]
    found = language_mixture.document_languages(spark.createDataFrame(asked, "doc_id long, text string"), models)
    found = {r["doc_id"]: r for r in found.collect()}
    assert found[1]["lang_pred"] == "aa" and set(found[1]["languages"]) == {"aa"}
    assert found[2]["lang_pred"] == "bb" and set(found[2]["languages"]) == {"bb", "cc"}
    assert [(found[i]["lang_pred"], found[i]["score"]) for i in (3, 4, 5)] == [("und", 0.0)] * 3


def test_mixing_reaches_the_targets(spark):
    plain, junk = "some words of prose here", "!!! ### $$$ %%% &&&"
    rows = [(i, junk if i % 4 == 0 else plain, "x", i) for i in range(400)] + [(900, None, "x", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = docs.where("doc_id < 100").selectExpr("doc_id", "if(doc_id % 4 = 0, 'junk', 'prose') as domain")
    mixed = mixing.mix(docs, labels, {"prose": 0.9, "junk": 0.1}).collect()
    expected = [sum(r["tokens"] * r["rate"] * r["probabilities"][k] for r in mixed) for k in (0, 1)]
    assert len(mixed) == 401 and expected[0] / sum(expected) == pytest.approx(0.9, abs=0.001)
    assert min(r["copies"] for r in mixing.mix(docs, labels, {"prose": 0.9, "junk": 0.1}, least=1).collect()) >= 1


def test_mixing_tells_domains_apart_by_their_words(spark):
    draw = random.Random(5)
    parts = {"sea": ["ka", "lo", "mi"], "land": ["ster", "gun", "hof"]}  # made-up words, no punctuation or capitals
    names = {i: "land" if i % 4 == 0 else "sea" for i in range(400)}
    write = lambda name: " ".join("".join(draw.choices(parts[name], k=2)) for _ in range(40))
    docs = frame(spark, [(i, write(name)) for i, name in names.items()])
    labels = spark.createDataFrame([(i, names[i]) for i in range(200)], "doc_id long, domain string")
    mixed = mixing.mix(docs, labels, {"sea": 0.4, "land": 0.6}).collect()
    held_out = [r for r in mixed if r["doc_id"] >= 200]
    assert all((r["probabilities"][1] > 0.5) == (names[r["doc_id"]] == "land") for r in held_out)
    used = sum(r["tokens"] * r["rate"] for r in mixed if names[r["doc_id"]] == "land")
    assert used / sum(r["tokens"] * r["rate"] for r in mixed) == pytest.approx(0.6, abs=0.02)


def test_mixing_many_domains(spark, recwarn):
    draw, n = np.random.default_rng(6), 150
    rows = []
    for i in range(6_000):
        chances = draw.dirichlet(np.full(n, 0.02)) * 0.3
        chances[i % n] += 0.7
        rows.append((int(draw.integers(50, 500)), chances.tolist()))
    documents = spark.createDataFrame(rows, "tokens long, probabilities array<double>").withColumn("cell", mixing.cell())
    weights = {f"d{k}": 1.0 + (k % 3) / 2 for k in range(n)}
    rates = {r["cell"]: r["rate"] for r in mixing.fitted_rates(documents, weights, 0.0).collect()}
    found = sum(r["tokens"] * rates[r["cell"]] * np.array(r["probabilities"]) for r in documents.collect())
    assert found / found.sum() == pytest.approx(np.array(list(weights.values())) / sum(weights.values()), abs=0.001)
    assert not [w for w in recwarn.list if "cannot be reached" in str(w.message)]


def test_tokens_of_scripts_without_blanks(spark):
    rows = mixing.measured(frame(spark, [(1, "\u4e2d\u6587\u5b57"), (2, "two words"), (3, "!!! ###"), (4, None)])).collect()
    assert {r["doc_id"]: r["tokens"] for r in rows} == {1: 3, 2: 2, 3: 2, 4: 0}


def test_mixing_reports_weights_out_of_reach(spark):
    docs = frame(spark, [(i, "the same words everywhere") for i in range(200)])
    labels = docs.selectExpr("doc_id", "if(doc_id % 4 = 0, 'a', 'b') as domain")
    with pytest.warns(UserWarning, match=r"a 25\.\d% \(wanted 60\.0%\)"):
        mixing.mix(docs, labels, {"a": 0.6, "b": 0.4})


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert passages.remove_repeats(empty).count() == 0
    assert fingerprints.near_duplicates(empty).count() == 0
    assert packing.pack(packing.token_pieces(empty, tokenizer_path())).count() == 0
    assert token_lengths.length_histogram(token_lengths.token_lengths(empty, tokenizer_path())).count() == 0
    labels = spark.createDataFrame([], "doc_id long, domain string")
    assert mixing.mix(empty, labels, {"a": 1.0, "b": 1.0}).count() == 0
    models = language_mixture.learn_languages(empty.selectExpr("doc_id", "text", "chunk as lang"))
    assert language_mixture.document_languages(empty, models).count() == 0

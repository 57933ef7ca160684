"""Exact copies, spelling variants and conversation tries against brute force, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from tripwire.llm import conversation_tries, exact_copies, spelling

DOCS = "doc_id long, text string, keep_id int, row int"  # two names that the operators use themselves


@pytest.mark.parametrize("table_bytes", [2_000, 64 << 20])
def test_exact_copies(spark, table_bytes):
    draw = random.Random(1)
    texts = [f"text {i} " * draw.randint(1, 9) for i in range(30)] + ["é́", "é", "É", " ", "long " * 2_000]
    made = [(i, draw.choice(texts), i, i) for i in range(300)] + [(i, "hot", i, i) for i in range(300, 450)]
    made += [(450, None, 0, 0), (451, "", 0, 0), (None, "hot", 0, 0), (None, "alone", 0, 0), (None, "alone", 1, 1)]
    made += [(449, "hot", 449, 449)]  # a repeated row
    rows = exact_copies.exact_copies(spark.createDataFrame(made, DOCS).repartition(3), table_bytes).collect()
    assert len(rows) == len(made)
    groups = {}
    for doc_id, text, *_ in made:
        groups.setdefault(text or "", []).append(doc_id)
    want = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        want.update((i, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids)
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in rows) == want
    kept = [r for r in rows if r["kept"]]
    assert len(kept) == len(groups) == len({r["text_sha256"] for r in kept})
    assert all(r["doc_id"] == r["keep_id"] for r in kept)


def test_nothing_to_compare(spark):
    assert exact_copies.exact_copies(spark.createDataFrame([], DOCS)).count() == 0
    assert spelling.spelling_variants(spelling.word_counts(spark.createDataFrame([], DOCS))).count() == 0
    empty = conversation_tries.ordered_turns(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert conversation_tries.conversation_trie(empty).count() == 0


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(counts: dict[str, int], ratio: int) -> dict[str, tuple]:
    near = {a: [b for b in counts if one_edit_apart(a, b)] for a in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda b: (-counts[b], b), default=None)
        form[word] = best if best and counts[best] >= ratio * counts[word] else None
    found = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        found[word] = (form[word], root, counts[word], len(near[word]), counts.get(form[word]))
    return found


def test_spelling_variants(spark):
    draw = random.Random(2)
    stems = ["".join(draw.choices("abcdeé÷", k=draw.randint(7, 11))) for _ in range(40)] + ["a" * 9, "ab" * 5]
    words = set(stems)
    for word in stems + stems:
        at, letter = draw.randrange(len(word)), draw.choice("abcdzÿ")
        words |= {word[:at] + letter + word[at:], word[:at] + word[at + 1 :], word[:at] + letter + word[at + 1 :]}
    counts = {word: draw.choice([2, 3, 20, 30, 200, 2_500]) for word in sorted(words)}
    counts |= {"q" * 3_000: 2, "q" * 3_001: 40}
    rows = [*counts.items(), (None, 9), ("", 9), (stems[0][:-1] + "!", 1)]
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n long").repartition(3)).collect()
    assert {r["word"]: tuple(r)[1:] for r in found} == plain_variants(counts, 10) and len(found) == len(counts)


@pytest.mark.parametrize("cells", [3, 1 << 18])
def test_neighbours_of_reduced_words(cells, monkeypatch):
    """Every string one edit away is a neighbour, or has the word as its own neighbour."""
    monkeypatch.setattr(spelling, "CELLS", cells)
    draw = np.random.default_rng(3)

    def keys(row):
        found = [int(k) for _, keys in spelling.neighbour_keys(np.array([row])) for k in keys]
        assert len(found) == len(set(found))
        return found

    for _ in range(30):
        row = draw.integers(0, spelling.SYMBOLS, 7).tolist()
        at, symbol = int(draw.integers(0, 7)), int(draw.integers(0, spelling.SYMBOLS))
        for other in (row[:at] + row[at + 1 :], row[:at] + [symbol] + row[at:], row[:at] + [symbol] + row[at + 1 :]):
            assert keys(other)[0] in keys(row) or keys(row)[0] in keys(other)


def test_words_of_documents(spark):
    made = [(1, "Éléphant ÉLÉPHANT elephant-Elephants x"), (2, None), (3, "short ELEPHANTS " + "a" * 100_000)]
    docs = spark.createDataFrame([(*m, 0, 0) for m in made], DOCS)
    found = {r["word"]: r["n"] for r in spelling.word_counts(docs).collect()}
    assert found == {"Éléphant": 1, "ÉlÉphant": 1, "elephant": 1, "elephants": 2, "a" * 100_000: 1}


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = {}, {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def below(node):
        saved = (len(members[node]) - 1) * len(node[-1][1].encode().split()) if node else 0
        parts = [below(child) for child in children.get(node, [])]
        return sum(p[0] for p in parts) + (not parts), sum(p[1] for p in parts) + saved

    rows = set()
    for node, ids in members.items():
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        figures = (len(ids), len(children.get(node, [])), *below(node))
        rows.add((min(ids), len(node), parent, *figures, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("shard_turns", [7, 60, 500_000])
def test_conversation_trie(spark, shard_turns):
    draw = random.Random(4)
    says = [("user", "hello there"), ("user", ""), ("", "a b\tc"), ("assistant", "hello there"), ("assistant", " x y")]
    made = {i: draw.choices(says, k=draw.randint(0, 5)) for i in range(120)}
    made |= {i: says[:3] for i in range(120, 200)}  # one conversation that many repeat
    made |= {i: says[:1] + [("user", f"w{i}")] for i in range(200, 240)} | {999: [("user", "again")] * 300}
    rows = [(i, [(role or None, text or None) for role, text in turns], "x") for i, turns in made.items()]
    rows += [(None, [("user", "nobody")], "x")]
    table = spark.createDataFrame(rows, "conv_id long, turns array<struct<role: string, text: string>>, node string")
    found = conversation_tries.conversation_trie(table.repartition(3), shard_turns).collect()
    assert {tuple(r) for r in found} == plain_trie(made) and len(found) == len(plain_trie(made))


def test_turns_in_order(spark):
    rows = [(1, 2, "b", None), (1, None, "a", "x"), (1, 1, None, "z"), (1, 1, None, "y"), (2, None, None, None), (None, 1, "a", "a")]
    found = conversation_tries.ordered_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    turns = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in found.collect()}
    assert turns == {1: [("a", "x"), ("", "y"), ("", "z"), ("b", "")], 2: [("", "")]}

"""Mixing a corpus to target weights when domain membership is uncertain.

A classifier learned from a labelled table gives every document a probability
for each domain, from the words of its whole text and from how it is written.
Document rates (how often each document is used) are then fitted so that the
expected tokens of each domain reach their targets, by projected gradient
descent on the squared miss.  Everything runs as DataFrame aggregates; documents
whose likeliest domain is the same and about equally probable share a rate, so
the descent works on their totals.

No document is judged by word counts that it is part of.  The labelled documents
therefore show how far words can be trusted: fully for languages, not at all for
domains that differ in nothing but their name.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwire.workspace import cut_lineage

LEVELS = 8  # each signal is read in so many steps
BUCKETS = 1 << 14  # words are counted by hash in a table of this size
PARTS = 4  # the documents of each part are judged by the word counts of the others
TRUST = [0.0, *(2.0**k for k in range(-6, 4))]  # weights of the words' evidence to choose from
STEPS_OF_CHANCE = 100  # documents of one likeliest domain and nearly equal chance share a rate
SHIFTS = 20  # most corrections of the domains' expected tokens
STEPS = 200
CLOSE = 1e-4  # largest miss of a domain, as a share of all tokens, at which the descent ends
# Scripts without blanks between words count by character.
WORD = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]|[\p{L}\p{M}\p{N}]+"


def signals(text: Column) -> dict[str, Column]:
    """Counts over a whole text that tell kinds of writing apart."""
    return {
        "words": F.regexp_count(text, F.lit(r"\S+")),
        "symbols": F.regexp_count(text, F.lit(r"[!-/:-@\[-`{-~]")),
        "capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
    }


def word_buckets(words: Column) -> Column:
    """Hashes of distinct words."""
    return F.transform(F.array_distinct(words), lambda word: F.pmod(F.hash(word), F.lit(BUCKETS)).cast("smallint"))


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, tokens, the level of each signal per word, part and buckets.

    Tokens are the runs between blanks of the whole text, or its words where
    those are more, as in scripts without blanks.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    counted = docs.select(
        F.col("doc_id").cast("long"),
        *(c.cast("long").alias(n) for n, c in signals(text).items()),
        F.pmod(F.xxhash64(text), F.lit(PARTS)).cast("int").alias("part"),  # copies of a text share their part
        F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)).alias("found"),
    )
    tokens = F.greatest("words", F.size("found")).cast("long").alias("tokens")
    per_word = F.greatest("words", F.lit(1))

    def level(name: str) -> Column:
        # Steps double from 1/16 per word on: 0, up to 1/16, 1/8, ...
        step = F.ceil(F.log2(F.greatest(F.col(name) * 16 / per_word, F.lit(0.5)))) + 1
        return F.least(F.greatest(step, F.lit(0)), F.lit(LEVELS - 1)).cast("int").alias(name)

    buckets = word_buckets(F.col("found")).alias("buckets")
    return counted.select("doc_id", tokens, level("symbols"), level("capitals"), "part", buckets)


def word_weights(learned: DataFrame, n_domains: int) -> np.ndarray:
    """Evidence of each bucket for each domain, by the part to be judged: part x domain x bucket."""
    place = (F.col("part") * n_domains + F.col("domain")) * BUCKETS
    found = learned.select(place.alias("place"), F.explode("buckets").alias("bucket"))
    rows = found.groupBy((F.col("place") + F.col("bucket")).alias("place")).count().collect()
    counts = np.zeros(PARTS * n_domains * BUCKETS)
    counts[[r["place"] for r in rows]] = [r["count"] for r in rows]
    counts = counts.reshape(PARTS, n_domains, BUCKETS)
    others = counts.sum(axis=0) - counts
    usual = others.sum(axis=1, keepdims=True) + 1
    usual /= usual.sum(axis=2, keepdims=True)
    # Each domain starts from the usual shares of words, with the weight of BUCKETS / 10 words.
    start = BUCKETS / 10
    weights = np.log((others + start * usual) / (others.sum(axis=2, keepdims=True) + start))
    return weights - weights.mean(axis=1, keepdims=True)


def with_evidence(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """Replace part and buckets by ``evidence``, what the words say for each domain.

    Words of one text depend on each other, so their sum counts by the root of their number.
    """

    def total(of_domain: np.ndarray) -> Column:
        # One text that Spark turns into an array once, not an expression per number.
        table = F.split(F.lit(",".join(f"{w:.5g}" for w in of_domain.ravel())), ",").cast("array<double>")
        first = F.col("part") * BUCKETS
        return F.aggregate("buckets", F.lit(0.0), lambda sum_, bucket: sum_ + F.get(table, first + bucket))

    root = F.sqrt(F.greatest(F.size("buckets"), F.lit(1)))
    evidence = F.array(*(total(weights[:, k]) / root for k in range(weights.shape[1])))
    return documents.withColumn("evidence", evidence).drop("part", "buckets")


def domain_probabilities(documents: DataFrame, labelled: DataFrame, domains: list[str]) -> DataFrame:
    """Add ``probabilities``, one per domain, by naive Bayes on words and signal levels.

    ``documents`` comes from ``measured``; ``labelled`` holds doc_id and domain.
    The counts per domain are few, whatever the size of the corpus.
    """
    number = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")).cast("int") - 1
    labels = labelled.where(F.col("domain").isin(domains)).select("doc_id", number.alias("domain"))
    weights = word_weights(documents.join(labels, "doc_id"), len(domains))
    documents = cut_lineage(with_evidence(documents, weights))
    learned = cut_lineage(documents.join(labels, "doc_id"))

    levels = ["symbols", "capitals"]
    counts = learned.groupBy("domain", *levels).count().collect()
    total = sum(r["count"] for r in counts)
    known = []  # log of each domain's chance by its size and the signals
    for domain in range(len(domains)):
        own = [r for r in counts if r["domain"] == domain]
        size = sum(r["count"] for r in own)
        terms = [F.lit(float(np.log((size + 1) / (total + len(domains)))))]
        for name in levels:
            chances = [(sum(r["count"] for r in own if r[name] == v) + 0.5) / (size + 0.5 * LEVELS) for v in range(LEVELS)]
            terms.append(F.element_at(F.array(*(F.lit(float(np.log(c))) for c in chances)), F.col(name) + 1))
        known.append(reduce(add, terms))

    def probability(score: Column, trust: float, shifts: list[float]) -> Column:
        """Chance of the domain whose own log chance, evidence and shift make up ``score``."""
        scores = (k + trust * F.col("evidence")[i] + shifts[i] for i, k in enumerate(known))
        return 1 / reduce(add, (F.exp(other - score) for other in scores))

    def probabilities(trust: float, shifts: list[float]) -> list[Column]:
        scores = (k + trust * F.col("evidence")[i] + shifts[i] for i, k in enumerate(known))
        return [probability(score, trust, shifts) for score in scores]

    shifts = [0.0] * len(domains)
    trust = 0.0
    if total:
        own = F.get(F.array(*known), F.col("domain"))
        right = (probability(own + t * F.get("evidence", F.col("domain")), t, shifts) for t in TRUST)
        surprises = learned.agg(*(F.avg(-F.log(F.greatest(p, F.lit(1e-12)))) for p in right)).first()
        trust = min(zip(surprises, TRUST))[1]
        shifts = token_shifts(learned, lambda tried: probabilities(trust, tried), shifts)
    return documents.withColumn("probabilities", F.array(*probabilities(trust, shifts))).drop("evidence")


def token_shifts(
    learned: DataFrame, probabilities: Callable[[list[float]], list[Column]], shifts: list[float]
) -> list[float]:
    """Shifts of the domains' scores at which the labelled documents' expected tokens are the true ones.

    Targets are shares of tokens, and long documents can be of other domains than short ones.
    """
    sums = [F.sum(F.when(F.col("domain") == k, F.col("tokens")).otherwise(0)) for k in range(len(shifts))]
    true = learned.agg(*sums).first()
    for _ in range(SHIFTS):
        expected = learned.agg(*(F.sum(p * F.col("tokens")) for p in probabilities(shifts))).first()
        if max(abs(t - e) for t, e in zip(true, expected)) <= CLOSE * sum(true):
            break
        shifts = [s + float(np.log(t / e)) if t and e else s for s, t, e in zip(shifts, true, expected)]
    return shifts


def cell() -> Column:
    """Number of the likeliest domain and the step of its probability."""
    highest = F.array_max("probabilities")
    return (F.array_position("probabilities", highest) * (STEPS_OF_CHANCE + 1) + F.floor(highest * STEPS_OF_CHANCE)).cast("int")


def fitted_rates(documents: DataFrame, weights: dict[str, float], least: float) -> DataFrame:
    """Rate of each ``cell`` of documents so that expected domain tokens match ``weights``.

    The total is the least at which no wanted domain has to shrink, so domains
    are repeated rather than thinned.  No rate falls below ``least``.  Warns with
    the expected shares if they miss the weights.
    """
    chances = [F.col("probabilities")[k] for k in range(len(weights))]
    means = (F.coalesce(F.try_divide(F.sum(p * F.col("tokens")), F.sum("tokens")), F.avg(p)) for p in chances)
    totals = F.sum("tokens").cast("double").alias("tokens"), F.array(*means).alias("probabilities")
    groups = cut_lineage(documents.groupBy("cell").agg(*totals))
    shares = [F.col("probabilities")[k] for k in range(len(weights))]

    def expected(rated: DataFrame) -> list[float]:
        sums = (F.sum(p * F.col("tokens") * F.col("rate")) for p in shares)
        return list(rated.agg(*(F.coalesce(s, F.lit(0.0)) for s in sums)).first())

    rated = groups.withColumn("rate", F.lit(1.0))
    have = expected(rated)
    wanted = [w / sum(weights.values()) for w in weights.values()]
    total = max((h / w for h, w in zip(have, wanted) if w > 0), default=0.0)
    targets = [total * w for w in wanted]
    # Misses count relative to the size of their domain at rate 1.  Probabilities sum
    # to one, so no direction is then steeper than one and a full step is safe.
    sizes = [max(h, 1.0) for h in have]
    for turn in range(STEPS):
        missed = [t - h for t, h in zip(targets, have)]
        if max(map(abs, missed)) <= CLOSE * total:
            break
        pull = F.array(*(F.lit(m / size) for m, size in zip(missed, sizes)))
        change = F.aggregate(F.zip_with("probabilities", pull, lambda p, by: p * by), F.lit(0.0), add)
        rated = rated.withColumn("rate", F.greatest(F.lit(float(least)), F.col("rate") + change))
        if turn % 10 == 9:
            rated = cut_lineage(rated)
        before, have = have, expected(rated)
        if max(abs(a - b) for a, b in zip(before, have)) <= CLOSE * total / 100:  # held back by the least rate
            break
    reached = [h / max(sum(have), 1.0) for h in have]
    if total and max(abs(r - w) for r, w in zip(reached, wanted)) > 10 * CLOSE:
        shares = ", ".join(f"{name} {r:.1%} (wanted {w:.1%})" for name, r, w in zip(weights, reached, wanted))
        warnings.warn(f"the domain weights cannot be reached; expected shares of tokens: {shares}", stacklevel=3)
    return cut_lineage(rated.select("cell", "rate"))


def mix(docs: DataFrame, labelled: DataFrame, weights: dict[str, float], least: float = 0.0) -> DataFrame:
    """How often to use each document so that the corpus has the wanted share of each domain.

    ``labelled`` holds doc_id and domain for some documents; ``weights`` gives
    the wanted share of tokens per domain; no rate falls below ``least``, which
    must not be negative, so 1 keeps every document.  Returns doc_id, tokens, probabilities
    (in the order of ``weights``), rate and copies, a whole number that equals
    the rate on average and depends on doc_id alone.  A null or empty text has
    no tokens and is rated like other texts of its kind.  With no labelled
    document all domains are equally probable.  Where the documents cannot be told
    apart well enough to reach the weights, a warning gives the expected shares.
    """
    documents = domain_probabilities(cut_lineage(measured(docs)), labelled, list(weights))
    documents = cut_lineage(documents.withColumn("cell", cell()))
    rates = fitted_rates(documents, weights, least)  # about 100 rows a domain at most
    draw = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 30)) / (1 << 30)
    return (
        documents.join(F.broadcast(rates), "cell")
        .withColumn("copies", F.floor(F.col("rate") + draw).cast("int"))
        .select("doc_id", "tokens", "probabilities", "rate", "copies")
    )

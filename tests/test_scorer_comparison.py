"""Comparisons, intervals and calibrations of scorers, and balanced exports, against brute force."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict
from itertools import combinations
from statistics import mean, variance

import numpy as np
import pyarrow as pa
import pytest

from tests.conftest import data_dir
from tripwire.functions.digests import keyed_numbers
from tripwire.operators import calibration, score_comparison
from tripwire.operators.ranks import ranked
from tripwire.plans import balanced_exports as be
from tripwire.plans import scorer_jobs
from tripwire.plans import scorer_comparison as sc


def place(score, others):
    return sum((o < score) + (o == score) / 2 for o in others) / len(others)


def test_areas_of_two_scorers(spark):
    draw = random.Random(1)
    labels = {i: float(draw.random() < 0.3) for i in range(150)}
    scores = {(s, i): round(y * pull + draw.gauss(0, 1), places)
              for s, pull, places in (("a", 1.5, 3), ("b", 0.7, 0), ("c", 0, 1)) for i, y in labels.items() if draw.random() < 0.8}
    scores |= {("same", i): scores["a", i] for i in labels if ("a", i) in scores} | {("one", 0): 1.0, ("one", 1): 1.0}
    rows = [(s, i, v, labels[i]) for (s, i), v in scores.items()]
    found = score_comparison.compare_areas(spark.createDataFrame(rows, "scorer string, reading_id long, score double, label double"))
    found = {(r["scorer_a"], r["scorer_b"]): tuple(r)[2:] for r in found.collect()}
    for a, b in combinations(["a", "b", "c", "same"], 2):
        both = [(scores[a, i], scores[b, i], y) for i, y in labels.items() if (a, i) in scores and (b, i) in scores]
        sides = []
        for k in (0, 1):
            low, high = ([row[k] for row in both if row[2] == y] for y in (0, 1))
            sides.append(([place(v, low) for v in high], [1 - place(v, high) for v in low]))
        (va, wa), (vb, wb) = sides
        error = math.sqrt(variance(x - y for x, y in zip(va, vb)) / len(va) + variance(x - y for x, y in zip(wa, wb)) / len(wa))
        want = (len(va), len(wa), mean(va), mean(vb), error, (mean(va) - mean(vb)) / error if error else None)
        assert found[a, b] == pytest.approx(want, abs=1e-9)
    assert {key for key in found if "one" in key} and all(r[4] is None for key, r in found.items() if "one" in key)


def test_latest_scores(spark):
    rows = [("a", 1, "1", 0.5), ("a", 1, "2", 0.7), ("a", 2, "1", 0.1), ("a", 2, "1", 0.2), ("a", 3, "1", 0.3), ("a", 3, "1", 0.3), ("a", 3, "9", None)]
    found = sc.latest_scores(spark.createDataFrame(rows, "scorer string, reading_id long, scored_at string, score double")).collect()
    assert sorted(map(tuple, found)) == [("a", 1, 0.7), ("a", 3, 0.3)]


def test_bootstrap_intervals(spark):
    draw, n = random.Random(2), 40
    rows = [("s", i % 90, float(i % 3 == 0), float(draw.random() < 0.4)) for i in range(130)] + [("t", 1, 0.0, 2.0)]
    table = spark.createDataFrame(rows, "scorer string, reading_id long, label double, prediction double")
    found = {(r["scorer"], r["metric"], r["label"]): tuple(r)[3:] for r in score_comparison.metric_intervals(table, n).collect()}

    def weight(resample, reading):
        u, k = int(hashlib.md5(f"{resample}:{reading}".encode()).hexdigest()[:8], 16) / 2**32, 0
        while u >= sum(1 / math.factorial(i) for i in range(k + 1)) / math.e:
            k += 1
        return k

    def figures(weights):
        cells = Counter()
        for (scorer, _, label, prediction), w in zip(rows, weights):
            cells[scorer, label, prediction] += w
        out = {}
        for scorer in ("s", "t"):
            own = {(y, p): w for (s, y, p), w in cells.items() if s == scorer}
            share = lambda a, b: a / b if b else 0.0
            out[scorer, "accuracy", None] = share(sum(w for (y, p), w in own.items() if y == p), sum(own.values()))
            for label in {y for y, _ in own}:
                hit = own.get((label, label), 0)
                precision = share(hit, sum(w for (_, p), w in own.items() if p == label))
                recall = share(hit, sum(w for (y, _), w in own.items() if y == label))
                out[scorer, "precision", label], out[scorer, "recall", label] = precision, recall
                out[scorer, "f1", label] = share(2 * precision * recall, precision + recall)
        return out

    plain, tried = figures([1] * len(rows)), [figures([weight(b, r[1]) for r in rows]) for b in range(n)]
    for key, value in plain.items():
        spread = sorted(t[key] for t in tried)
        assert found[key] == pytest.approx((value, spread[0], spread[-1])), key
    assert set(found) == set(plain)
    again = score_comparison.metric_intervals(table.repartition(5), n)
    assert {(r["scorer"], r["metric"], r["label"]): tuple(r)[3:] for r in again.collect()} == found


def test_keyed_numbers_of_arrays():
    keys = np.array([0, -1, 7, 1_000_046_685, -(2**63), 2**63 - 1])
    for seed, found in zip((0, 42, 199, 12_345), keyed_numbers((0, 42, 199, 12_345), keys)):
        assert found.tolist() == [int(hashlib.md5(f"{seed}:{k}".encode()).hexdigest()[:8], 16) for k in keys]


def test_resamples_do_not_repeat_rows():
    batch = pa.RecordBatch.from_pydict(
        {"scorer": ["a", "a", "b"] * 50, "reading_id": list(range(150)), "label": [1.0] * 150, "prediction": [0.0, 1.0, 0.0] * 50}
    )
    (found,) = score_comparison._resampled_cells(20)([batch])
    assert found.num_rows == 3 and {len(sizes) for sizes in found["sizes"].to_pylist()} == {21}
    assert [sizes[0] for sizes in found["sizes"].to_pylist()] == [50, 50, 50]


def test_calibration_is_the_best_rising_fit(spark):
    draw = random.Random(3)
    rows = [("s", round(draw.random() * 3, 2), float(draw.random() < 0.4)) for _ in range(600)] + [("up", float(i), float(i > 3)) for i in range(8)]
    table = spark.createDataFrame(rows, "scorer string, score double, label double")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # many partitions to merge
    ranges = calibration.fit_calibration(table)
    asked = spark.createDataFrame([("s", s) for _, s, _ in rows[:600]] + [("s", -9.0), ("s", 99.0), ("up", 3.5), ("new", 1.0)], "scorer string, score double")
    found = {(r["scorer"], r["score"]): r["probability"] for r in calibration.calibrated(asked, ranges.cache()).collect()}
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    cells = defaultdict(list)
    for _, score, label in rows[:600]:
        cells[score].append(label)
    scores = sorted(cells)
    sums, sizes = [sum(cells[s]) for s in scores], [len(cells[s]) for s in scores]
    for k, score in enumerate(scores):  # the fit is a maximum of minimal means over all spans around a score
        best = max(min(sum(sums[i : j + 1]) / sum(sizes[i : j + 1]) for j in range(k, len(scores))) for i in range(k + 1))
        assert found["s", score] == pytest.approx(best)
    assert found["s", -9.0] == found["s", scores[0]] and found["s", 99.0] == found["s", scores[-1]]
    assert found["up", 3.5] == 0 and found["new", 1.0] is None


def test_ranks_in_large_groups(spark):
    rows = [(i % 3 // 2, (i * 7_919) % 10_007) for i in range(5_000)]
    found = ranked(spark.createDataFrame(rows, "g int, v int"), ["g"], "v").collect()
    for group in (0, 1):
        own = sorted(v for g, v in rows if g == group)
        assert [r["v"] for r in sorted((r for r in found if r["g"] == group), key=lambda r: r["rank"])] == own


@pytest.mark.parametrize("sent", [0, 200_000])
def test_balanced_exports_rank_few_examples(spark, monkeypatch, sent):
    seen = []
    monkeypatch.setattr(be, "SPANS_TO_SEND", sent)
    monkeypatch.setattr(be, "ranked", lambda rows, *by, f=be.ranked: seen.append(rows.count()) or f(rows, *by))
    rows = [(i % 3 if i % 50 else 7, i or None, [float(i)], float(i % 7 == 0 and i % 50 > 0)) for i in range(3_000)]
    examples = spark.createDataFrame(rows, "machine_id long, reading_id long, features array<double>, label double")
    found = be.balanced_exports(examples).collect()

    def digest(reading_id):
        return "" if reading_id is None else hashlib.md5(f"11:{reading_id}".encode()).hexdigest()

    want = []
    for machine in (None, 0, 1, 2, 7):  # machine 7 never fails and has the example without an id
        own = [r for r in rows if machine is None or r[0] == machine]
        of = [sorted(digest(r[1]) for r in own if r[3] == y) for y in (0, 1)]
        k = min(map(len, of))
        want += [(machine, d, y, "train" if at < 7 * k // 10 else "test") for y in (0, 1) for at, d in enumerate(of[y][:k])]
    assert sorted((str(r["machine_id"]), digest(r["reading_id"]), r["label"], r["part"]) for r in found) == sorted((str(m), *r) for m, *r in want)
    assert 0 < seen[0] < len(rows) * 2 / 5


def test_jobs_on_logged_scores(spark):
    folder = data_dir("sf0.001")
    areas = sc.compare_scorer_areas(spark, folder).collect()
    assert len(areas) == 3 and all(0 <= r["area_a"] <= 1 and r["std_error"] > 0 for r in areas)
    report = {(r["scorer"], r["metric"], r["label"]): r["value"] for r in scorer_jobs.class_report(spark, folder).where("metric in ('accuracy', 'precision', 'recall', 'f1')").collect()}
    intervals = sc.class_report_intervals(spark, folder).collect()
    assert {(r["scorer"], r["metric"], r["label"]): r["value"] for r in intervals} == pytest.approx(report)
    assert all(r["low"] <= r["high"] for r in intervals)
    scores = sc.calibrate_logged_scores(spark, folder)
    assert scores.count() == scores.select("score_id").distinct().count() and scores.where("probability between 0 and 1").count() == scores.count()

"""Hand-sized cases and properties of the operators, on rows built in each test."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tripwire.operators import class_metrics as cm
from tripwire.operators import splits
from tripwire.operators import threshold_curves as tc
from tripwire.sources import export_lines as el
from tripwire.sources.libsvm import parsed_libsvm

# ------------------------------------------------------------------ ingest


INGEST_CASES = [
    ("1,2,3,4,5,1", [1.0, 2.0, 3.0, 4.0, 5.0], 1.0),
    ("1,2,3,4,5,0,extra", [1.0, 2.0, 3.0, 4.0, 5.0], 0.0),
    (" 1.5 ,2e0,3d,4,5,1", [1.5, 2.0, 3.0, 4.0, 5.0], 1.0),
    ("NaN,2,3,4,5,1", [math.nan, 2.0, 3.0, 4.0, 5.0], 1.0),
    ("-Infinity,+2.,.5,4F,5,1\r", [-math.inf, 2.0, 0.5, 4.0, 5.0], 1.0),
    ("1,2,3", None, None),
    ("1,x,3,4,5,0", None, None),
    ("1,,3,4,5,0", None, None),
    ('"1",2,3,4,5,1', None, None),
    ("a,b,c,d,e,y", None, None),
    ("", None, None),
    ("inf,2,3,4,5,1", None, None),
    ("nan,2,3,4,5,1", None, None),
    ("0x1p3,2,3,4,5,1", None, None),
    ("1,2,3,4,5,2", None, None),
]


def test_ingest_cases(spark):
    rows = [(i, "f/part", i, v) for i, (v, _, _) in enumerate(INGEST_CASES)]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line_no long, value string")
    got = {r["line_id"]: r for r in el.validated_lines(lines).collect()}
    for i, (_, feats, label) in enumerate(INGEST_CASES):
        r = got[i]
        if feats is None:
            assert r["reason"] is not None, INGEST_CASES[i]
            continue
        assert r["reason"] is None, (INGEST_CASES[i], r["reason"])
        assert r["label"] == label
        for a, b in zip(r["features"], feats):
            assert (math.isnan(a) and math.isnan(b)) or a == b


def test_finite_and_non_negative_rules(spark):
    lines = spark.createDataFrame(
        [(1, "g/a", 1, "NaN,2,3,4,5,1"), (2, "g/a", 2, "-1,2,3,4,5,1"), (3, "g/a", 3, "1,2,3,4,5,1")],
        "line_id long, file_name string, line_no long, value string",
    )
    reasons = {r["line_id"]: r["reason"] for r in
               el.validated_lines(lines, finite=True, non_negative=True).collect()}
    assert reasons == {1: el.NOT_FINITE, 2: el.NEGATIVE, 3: None}


def test_strict_loader_fails_on_a_bad_line(spark):
    good = spark.createDataFrame([(1, "1,2,3,4,5,7")], "line_id long, value string")
    assert el.strict_examples(good).collect()[0]["label"] == 7.0
    bad = spark.createDataFrame([(1, "1,2,3,4,5,1"), (2, "1,2")], "line_id long, value string")
    with pytest.raises(Exception, match="unparsable export line 2"):
        el.strict_examples(bad).collect()


def test_libsvm_cases(spark):
    cases = [
        ("1 1:0.5 3:2", [0.5, 0.0, 2.0, 0.0, 0.0], 1.0),
        ("  0 2:1e1 5:3d  ", [0.0, 10.0, 0.0, 0.0, 3.0], 0.0),
        ("1", [0.0] * 5, 1.0),
        ("1 3:1 2:1", None, None),
        ("1 7:1", None, None),
        ("1 0:1", None, None),
        ("1 2:x", None, None),
        ("x 2:1", None, None),
        ("1 2", None, None),
    ]
    rows = [(i, "svm/part", v) for i, (v, _, _) in enumerate(cases)]
    rows += [(100, "svm/part", "# comment"), (101, "svm/part", "   "), (102, "svm/part", "")]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, value string")
    got = {r["line_id"]: r for r in parsed_libsvm(lines).collect()}
    assert not {100, 101, 102} & set(got)
    for i, (_, feats, label) in enumerate(cases):
        if feats is None:
            assert got[i]["reason"] is not None, cases[i]
        else:
            assert got[i]["reason"] is None, (cases[i], got[i]["reason"])
            assert list(got[i]["features"]) == feats and got[i]["label"] == label


# ------------------------------------------------------------------ splits


def test_subtract_keeps_duplicates_of_unmatched_values(spark):
    df = spark.createDataFrame([(i, [float(v)], 1.0) for i, v in enumerate([1, 1, 2, 2, 3])],
                               "line_id long, features array<double>, label double")
    other = spark.createDataFrame([(9, [1.0], 1.0)], "line_id long, features array<double>, label double")
    got = sorted(r["features"][0] for r in splits.subtract_rows(df, other, ["features", "label"]).collect())
    assert got == [2.0, 2.0, 3.0]


def test_subtract_matches_nan_by_value(spark):
    df = spark.createDataFrame([(1, [math.nan], 0.0), (2, [1.0], 0.0)],
                               "line_id long, features array<double>, label double")
    other = spark.createDataFrame([(3, [math.nan], 0.0)], "line_id long, features array<double>, label double")
    assert [r["line_id"] for r in splits.subtract_rows(df, other, ["features", "label"]).collect()] == [2]


def test_keyed_split_is_disjoint_complete_and_layout_free(spark):
    df = spark.range(5000).withColumnRenamed("id", "line_id")
    a = {r["line_id"]: r["part"] for r in splits.with_part(df, "line_id", 11, 0.6).collect()}
    b = {r["line_id"]: r["part"] for r in
         splits.with_part(df.repartition(7).orderBy(F.rand(3)), "line_id", 11, 0.6).collect()}
    assert a == b and len(a) == 5000
    share = sum(p == "train" for p in a.values()) / 5000
    assert 0.57 < share < 0.63
    train, test = splits.split(df, "line_id", 11, (0.6, 0.4))
    ids_train = {r[0] for r in train.collect()}
    ids_test = {r[0] for r in test.collect()}
    assert not ids_train & ids_test and len(ids_train | ids_test) == 5000
    assert ids_train == {k for k, p in a.items() if p == "train"}


# ------------------------------------------------------------------ class metrics


def _pairs(spark, rows):
    return spark.createDataFrame([(float(p), float(l)) for p, l in rows], "prediction double, label double")


def test_class_report_hand_case(spark):
    rows = [(0, 0)] * 3 + [(1, 0)] + [(0, 1)] * 2 + [(1, 1)] * 3 + [(2, 1)]
    cells = cm.cells(_pairs(spark, rows))
    rep = {(r["metric"], r["label"], r["prediction"]): r["value"] for r in cm.report(cells).collect()}
    assert rep[("confusion", 0.0, 0.0)] == 3 and rep[("confusion", 0.0, 1.0)] == 1
    assert rep[("confusion", 1.0, 0.0)] == 2 and rep[("confusion", 1.0, 1.0)] == 3
    assert ("confusion", 1.0, 2.0) not in rep
    assert rep[("accuracy", None, None)] == pytest.approx(0.6)
    assert rep[("overall_recall", None, None)] == pytest.approx(0.6)
    assert rep[("precision", 0.0, None)] == pytest.approx(0.6)
    assert rep[("recall", 0.0, None)] == pytest.approx(0.75)
    assert rep[("f1", 0.0, None)] == pytest.approx(0.666667, abs=1e-6)
    assert rep[("precision", 1.0, None)] == pytest.approx(0.75)
    assert rep[("recall", 1.0, None)] == pytest.approx(0.5)
    assert rep[("f1", 1.0, None)] == pytest.approx(0.6)


def test_never_predicted_class_has_zero_precision(spark):
    cells = cm.cells(_pairs(spark, [(0, 0), (0, 1)]))
    pc = {r["label"]: r for r in cm.per_class(cells).collect()}
    assert pc[1.0]["precision"] == 0.0 and pc[1.0]["f1"] == 0.0


def test_binary_extras_null_for_absent_class(spark):
    cells = cm.cells(_pairs(spark, [(0, 0), (1, 0)]))
    extras = {r["metric"]: r["value"] for r in cm.binary_extras(cells).collect()}
    assert extras["precision_1"] is None and extras["recall_1"] is None
    assert extras["recall_0"] == pytest.approx(0.5)


# ------------------------------------------------------------------ curves

EIGHT = [(2, 1), (2, 0), (1, 1), (0.5, 1), (-1, 0), (-1, 1), (-2, 0), (-2, 0)]


def _scores(spark, rows, group="s"):
    return spark.createDataFrame([(group, float(s), float(l)) for s, l in rows],
                                 "scorer string, score double, label double")


def test_threshold_hand_case(spark):
    counts = tc.threshold_counts(_scores(spark, EIGHT), ["scorer"])
    m = {r["threshold"]: r for r in tc.threshold_metrics(counts, ["scorer"]).collect()}
    expect = {2: (0.5, 0.25, 0.333333, 0.277778), 1: (0.666667, 0.5, 0.571429, 0.526316),
              0.5: (0.75, 0.75, 0.75, 0.75), -1: (0.666667, 1, 0.8, 0.909091),
              -2: (0.5, 1, 0.666667, 0.833333)}
    for t, (p, r, f1, f2) in expect.items():
        got = m[float(t)]
        assert (got["precision"], got["recall"], got["f1"], got["f2"]) == pytest.approx((p, r, f1, f2), abs=1e-6)
    roc = [v for r in tc.roc_curve(counts, ["scorer"]).orderBy("point_no").collect()
           for v in (r["fpr"], r["tpr"])]
    assert roc == pytest.approx([0, 0, 0.25, 0.25, 0.25, 0.5, 0.25, 0.75, 0.5, 1, 1, 1, 1, 1])
    pr = [v for r in tc.pr_curve(counts, ["scorer"]).orderBy("point_no").collect()
          for v in (r["recall"], r["precision"])]
    assert pr == pytest.approx([0, 0.5, 0.25, 0.5, 0.5, 2 / 3, 0.75, 0.75, 1, 2 / 3, 1, 0.5])
    areas = tc.curve_areas(counts, ["scorer"]).collect()[0]
    assert areas["area_under_roc"] == pytest.approx(0.75)
    assert areas["area_under_pr"] == pytest.approx(0.625)


def test_single_class_areas(spark):
    pos = tc.curve_areas(tc.threshold_counts(_scores(spark, [(1, 1), (0, 1)]), ["scorer"]), ["scorer"])
    neg = tc.curve_areas(tc.threshold_counts(_scores(spark, [(1, 0), (0, 0)]), ["scorer"]), ["scorer"])
    p, n = pos.collect()[0], neg.collect()[0]
    assert (p["area_under_roc"], p["area_under_pr"]) == (1.0, 1.0)
    assert (n["area_under_roc"], n["area_under_pr"]) == (0.0, 0.0)


def test_counts_over_many_partitions(spark):
    import random

    rnd = random.Random(5)
    rows = [(round(rnd.gauss(0, 1), 2), float(rnd.random() < 0.3)) for _ in range(3000)]
    df = _scores(spark, rows, "a").unionByName(_scores(spark, rows[:700], "b"))
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")  # small cells would otherwise share a partition
    try:
        counts = tc.threshold_counts(df, ["scorer"])
        plan = counts._jdf.queryExecution().executedPlan().toString()
        got = [tuple(r) for r in counts.orderBy("scorer", "point_no").select(
            "scorer", "point_no", "threshold", "tp", "fp").collect()]
    finally:
        spark.conf.unset(coalesce)
    want = []
    for name, own in (("a", rows), ("b", rows[:700])):
        for i, t in enumerate(sorted({s for s, _ in own}, reverse=True)):
            above = [label for s, label in own if s >= t]
            want.append((name, i + 1, t, int(sum(above)), int(len(above) - sum(above))))
    assert got == want
    row_level = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert any("part#" in line for line in row_level)


def test_counts_are_summed_in_small_parts(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(tc, "PART_BITS", 3)
    monkeypatch.setattr(tc, "cut_lineage", lambda df, cut=tc.cut_lineage: seen.append(cut(df)) or seen[-1])
    rows = [(score, float(score % 3 == 0)) for score in range(50)] * 2
    df = _scores(spark, rows, "a").unionByName(_scores(spark, rows[:9], "b"))
    got = tc.threshold_counts(df, ["scorer"]).select("scorer", "point_no", "threshold", "tp", "fp").collect()
    want = []
    for name, own in (("a", rows), ("b", rows[:9])):
        for i, t in enumerate(sorted({s for s, _ in own}, reverse=True)):
            above = [label for s, label in own if s >= t]
            want.append((name, i + 1, t, int(sum(above)), int(len(above) - sum(above))))
    assert sorted(map(tuple, got)) == sorted(want)
    assert seen[0].groupBy("part").count().agg({"count": "max"}).first()[0] <= 8


def test_best_f1_prefers_highest_threshold_on_ties(spark):
    # F1 is 2/3 at thresholds 4 and 1, lower in between.
    counts = tc.threshold_counts(_scores(spark, [(4, 1), (3, 0), (2, 0), (1, 1)]), ["scorer"])
    best = tc.best_f1(tc.threshold_metrics(counts, ["scorer"]), ["scorer"]).collect()[0]
    assert best["threshold"] == 4.0 and best["f1"] == pytest.approx(2 / 3)

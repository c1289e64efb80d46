"""Column functions on small hand-built inputs, including the awkward rows."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from cardwatch.functions.auc import auc_interval, exact_auc
from cardwatch.functions.bands import display_probability, probability_band
from cardwatch.functions.messages import decode_transactions, encode_transactions, record_outcome, repair_transactions
from cardwatch.functions.ordering import with_position
from cardwatch.schema import TRANSACTION_FIELDS


def test_auc_ties_count_half(spark):
    df = spark.createDataFrame([(0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0)], "s double, y int")
    assert exact_auc(df, "s", "y").collect()[0].auc == 0.875


def test_auc_matches_pair_count(spark):
    rnd = random.Random(7)
    rows = [(float(rnd.randint(-30, 30)) if rnd.random() > 0.02 else float("inf"), rnd.random() < 0.3, i % 3) for i in range(3000)]
    rows += [(float("nan"), True, 0), (None, False, 1)]
    df = spark.createDataFrame([(s, int(y), g) for s, y, g in rows], "s double, y int, g int")
    got = {r.g: r.auc for r in exact_auc(df, "s", "y", by=["g"], blocks=16).collect()}
    for g in range(3):
        pos = [s for s, y, gg in rows if gg == g and y and s is not None and not math.isnan(s)]
        neg = [s for s, y, gg in rows if gg == g and not y and s is not None and not math.isnan(s)]
        wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
        assert math.isclose(got[g], wins / (len(pos) * len(neg)), rel_tol=1e-12)


def test_auc_is_null_with_one_class(spark):
    df = spark.createDataFrame([(0.2, 1), (0.4, 1)], "s double, y int")
    assert exact_auc(df, "s", "y").collect()[0].auc is None


def test_bands_and_display(spark):
    vals = [0.0, 0.1, 0.3, 0.7, 0.8, 0.95, 1.0, None, 1.005, 0.125, 2.675, 0.8004999]
    df = spark.createDataFrame([(v,) for v in vals], "p double")
    rows = df.select("p", probability_band("p").alias("b"), display_probability("p").alias("t")).collect()
    bands = {r.p: r.b for r in rows if r.p is not None and r.p <= 1}
    assert bands == {0.0: 0.0, 0.1: 0.1, 0.125: 0.1, 0.3: 0.3, 0.7: 0.7, 0.8: 0.8, 0.8004999: 0.8, 0.95: 0.9, 1.0: 0.9}
    text = {r.p: r.t for r in rows}
    assert text[0.8] == "0.800" and text[None] is None and text[0.125] == "0.125" and text[0.8004999] == "0.800"
    assert text[1.005] == "1.005"


def test_decode_rules(spark):
    # Payloads made up for the test: good, wrong case, quoted number, NaN text, junk, BOM, arrays.
    payloads = [
        '{"Time":1,"Amount":2.5,"Class":1}',
        '{"time":1,"Amount":2}',
        '{"Time":"1.5","Amount":2}',
        '{"Time":"NaN","Amount":2}',
        '{"Time":null,"Amount":2,"z":1}',
        '{"Time":1e999,"Class":true}',
        '{"Time":1,"Amount":',
        "junk",
        '[{"Time":1}]',
        "",
        None,
        "﻿{\"Time\":5.0}",
        '{"Time":1} trailing',
        '{"Time":NaN,"Amount":1}',
        '{"Time":"Infinity","Amount":1,"V1":"-INF"}',
        '{"note":"a \\"x\\": NaN, b","Time":1}',
        '{"Time":1}{"Time":3}',
        '{"Time":1} x}',
        "{'Time':1}",
        '{"Time":1,"note":"a\x01b"}',
        '{"V1":1e999,"n":{"V1":"a"}}',
    ]
    df = spark.createDataFrame([(i, p.encode() if p is not None else None) for i, p in enumerate(payloads)], "offset long, value binary")
    out = {r.offset: r for r in decode_transactions(df, keep=["offset"]).withColumn("outcome", record_outcome()).collect()}
    assert (out[0].Time, out[0].Amount, out[0].Class) == (1.0, 2.5, 1.0)
    assert out[1].Time is None and out[1].Amount == 2.0
    assert out[2].Time is None and out[2].Amount == 2.0
    assert math.isnan(out[3].Time)
    assert out[4].Time is None and out[4].is_object
    assert out[5].Time == float("inf") and out[5].Class is None
    for i in (6, 7, 8, 9, 11, 12):
        assert not out[i].is_object and out[i].Time is None and out[i].outcome == "not_object", i
    assert out[10].outcome == "tombstone"
    assert not out[13].is_object and out[13].Amount is None
    assert out[14].is_object and out[14].Time is None and out[14].V1 is None and out[14].Amount == 1.0
    assert out[15].is_object and out[15].Time == 1.0
    for i in (16, 17, 18, 19):
        assert not out[i].is_object and out[i].Time is None, i
    assert out[20].V1 == float("inf")
    assert out[0].outcome == "invalid_features"


def test_encode_round_trip(spark):
    nan, inf = float("nan"), float("inf")
    base = [0.1 * i for i in range(28)]
    rows = [
        tuple([1.0] + base + [12.34, 1]),
        tuple([None] + [nan] + base[1:] + [None, None]),
        tuple([3.0] + [inf, -inf] + base[2:] + [1e-300, 0]),
    ]
    cols = ", ".join(["Time double"] + [f"V{i} double" for i in range(1, 29)] + ["Amount double", "Class int"])
    df = spark.createDataFrame(rows, cols)
    msgs = encode_transactions(df).withColumn("offset", F.monotonically_increasing_id())
    assert msgs.where(F.col("key").isNotNull()).count() == 0
    back = decode_transactions(msgs, keep=["offset"]).orderBy("offset").collect()
    for src, got in zip(rows, back):
        for name, v in zip(TRANSACTION_FIELDS, src):
            g = got[name]
            if v is None or (isinstance(v, float) and math.isnan(v)):
                assert g is None, name
            else:
                assert g == float(v), name


def test_positions_follow_order(spark):
    rnd = random.Random(3)
    rows = [(float(rnd.randint(0, 50)), float(i)) for i in range(500)]
    df = spark.createDataFrame(rows, "time double, amount double").repartition(7)
    got = with_position(df, [F.col("time").desc(), F.col("amount").desc()]).collect()
    expect = sorted(rows, reverse=True)
    assert sorted((r.pos, r.time, r.amount) for r in got) == [(i + 1, t, a) for i, (t, a) in enumerate(expect)]


def test_feature_validity_rules(spark):
    from cardwatch.functions.features import drop_invalid_feature_rows, finite_features

    base = [0.5] * 27
    rows = [(i, v, *base) for i, v in enumerate([1.0, None, float("nan"), float("inf")])]
    cols = "id int, " + ", ".join(f"V{i} double" for i in range(1, 29))
    df = spark.createDataFrame(rows, cols)
    assert sorted(r.id for r in drop_invalid_feature_rows(df).collect()) == [0, 3]
    assert sorted(r.id for r in df.where(finite_features()).collect()) == [0]


def test_positions_on_empty_input(spark):
    df = spark.createDataFrame([], "time double, amount double")
    out = with_position(df, [F.col("time"), F.col("amount")])
    assert out.count() == 0 and "pos" in out.columns


def test_repaired_fields(spark):
    # Made-up records, each with a fault in how a field is written.
    texts = {
        1: '\ufeff{"Time": 1, "V1": 2}', 2: '{"TIME": 1, "v1": 2.5}', 3: '{"time": 5, "Time": 1, "TIME": 6}', 4: '{"Time": " 1.50 ", "V1": "x"}',
        5: '{"Time": null, "time": 3}', 6: '{"Time": "1e999", "V1": -1e999}', 7: '{"Time": "Infinity", "V1": "NaN", "V2": " NaN "}',
        8: '{"Time": 1', 9: '[{"Time": 1}]', 10: None, 11: '{"Time": "01", "V1": "+1", "V2": true}', 12: '{"Time": 1}{"Time": 1}',
    }
    df = spark.createDataFrame([(i, t and t.encode()) for i, t in texts.items()], "offset long, value binary")
    out = {r.offset: tuple(map(str, (r.Time, r.V1, r.V2))) for r in repair_transactions(df, keep=["offset"]).collect()}
    none = "None"
    assert out == {
        1: ("1.0", "2.0", none), 2: ("1.0", "2.5", none), 3: ("1.0", none, none), 4: ("1.5", none, none), 5: (none, none, none),
        6: ("inf", "-inf", none), 7: (none, "nan", none), 8: (none,) * 3, 9: (none,) * 3, 10: (none,) * 3, 11: (none,) * 3, 12: (none,) * 3,
    }


def test_auc_interval_matches_a_plain_bootstrap(spark):
    rng = np.random.default_rng(5)
    label = (rng.random(400) < 0.15).astype(float)
    score = np.clip(np.round(rng.normal(0.3 + 0.2 * label, 0.15), 2), 0, 1)
    df = spark.createDataFrame(list(zip(score.tolist(), label.tolist())), "s double, y double")
    low, high = auc_interval(df, "s", "y")

    def area(rows):
        ones, zeros = score[rows][label[rows] == 1], score[rows][label[rows] == 0]
        return ((ones[:, None] > zeros) + 0.5 * (ones[:, None] == zeros)).mean()

    want = np.quantile([area(rng.integers(0, 400, 400)) for _ in range(4000)], [0.025, 0.975])
    assert np.abs(np.array([low, high]) - want).max() < 0.1 * (want[1] - want[0])
    assert auc_interval(df.where("y = 1"), "s", "y") is None

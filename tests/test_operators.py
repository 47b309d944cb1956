"""Operator semantics on small rows built here, including odd ones: nulls,
repeats, ties, hot keys and malformed text."""

from __future__ import annotations

import datetime as dt
import decimal
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions.paths import log_path_ids
from lakeload.functions.text import parse_amount, split_protocol, website_host
from lakeload.functions.times import iso_utc_time
from lakeload.operators.choose import pick_greatest
from lakeload.operators.neighbours import with_neighbours
from lakeload.operators.schema import SchemaDriftError, union_evolving
from lakeload.operators.upsert import BatchKeyError, assert_unique_keys, merge_into, upsert_latest
from lakeload.plans.task_logs import casefold

T0 = dt.datetime(2024, 1, 1)


def nkey(row):
    return [(v is None, str(v)) for v in row]


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*(cols or df.columns)).collect()), key=nkey)


def test_pick_greatest_ties_nulls_and_repeats(spark):
    df = spark.createDataFrame(
        [(1, 10, "a"), (1, 10, "b"), (1, None, "z"), (2, None, "x"), (2, None, "y"),
         (None, 5, "n"), (None, 7, "m"), (3, 1, "q"), (3, 1, "q")],
        "k INT, t INT, v STRING")
    got = rows(pick_greatest(df, ["k"], ["t"]))
    assert got == sorted([(1, 10, "b"), (2, None, "y"), (None, 7, "m"), (3, 1, "q")], key=nkey)


def test_pick_greatest_matches_brute_force_with_a_hot_key(spark):
    rng = random.Random(7)
    data = [(0 if rng.random() < 0.4 else rng.randint(1, 30), rng.choice([None, 1, 2, 3]),
             rng.choice([None, "a", "b", "é"])) for _ in range(2000)]
    df = spark.createDataFrame(data, "k INT, t INT, v STRING")
    best = {}
    for k, t, v in data:
        key = ((t is not None, t or 0), (v is not None, v or ""))
        if k not in best or key > best[k][0]:
            best[k] = (key, (k, t, v))
    assert rows(pick_greatest(df, ["k"], ["t", "v"])) == sorted((r for _, r in best.values()), key=nkey)


def test_neighbours_match_a_plain_window(spark):
    rng = random.Random(3)
    seen, data = set(), []
    for _ in range(1500):
        k = 0 if rng.random() < 0.5 else rng.randint(1, 20)
        t = T0 + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 5))
        if (k, t) not in seen:
            seen.add((k, t))
            data.append((k, t, rng.choice(["a", "b", None])))
    df = spark.createDataFrame(data, "k INT, t TIMESTAMP_NTZ, s STRING")
    got = with_neighbours(df, ["k"], "t", ["s"], bucket=F.date_trunc("hour", "t"))
    w = Window.partitionBy("k").orderBy("t")
    want = df.select("k", "t", "s", F.lag("t").over(w).alias("prev_t"), F.lag("s").over(w).alias("prev_s"),
                     F.lead("t").over(w).alias("next_t"), F.lead("s").over(w).alias("next_s"))
    assert rows(got, "k", "t", "s", "prev_t", "prev_s", "next_t", "next_s") == rows(want)


SCHEMA = "id BIGINT, t INT, v STRING"


def test_upsert_keeps_greater_and_merge_takes_batch(spark):
    target = spark.createDataFrame([(1, 20, "old"), (2, 5, "keep"), (4, None, "n")], SCHEMA)
    batch = spark.createDataFrame([(1, 10, "late"), (3, 1, "new"), (4, None, "tie")], SCHEMA)
    up = rows(upsert_latest(target, batch, ["id"], ["t"]))
    assert up == sorted([(1, 20, "old"), (2, 5, "keep"), (3, 1, "new"), (4, None, "tie")], key=nkey)
    for limit in (0, 100):
        assert rows(upsert_latest(target, batch, ["id"], ["t"], batch_rows=3, broadcast_limit=limit)) == up
    merged = rows(merge_into(target, batch, ["id"]))
    assert merged == sorted([(1, 10, "late"), (2, 5, "keep"), (3, 1, "new"), (4, None, "tie")], key=nkey)


def test_null_and_repeated_keys(spark):
    target = spark.createDataFrame([(None, 1, "t-null"), (1, 1, "a")], SCHEMA)
    batch = spark.createDataFrame([(None, 9, "b-null"), (1, 2, "x"), (1, 3, "y")], SCHEMA)
    # upsert rejects null keys and collapses repeated batch keys
    assert rows(upsert_latest(target, batch, ["id"], ["t"])) == [(1, 3, "y")]
    # merge refuses a batch repeating a key; null keys never match
    with pytest.raises(BatchKeyError):
        assert_unique_keys(batch, ["id"])
    ok = batch.where("v != 'x'")
    got = rows(merge_into(target, ok, ["id"]), "v")
    assert got == [("b-null",), ("t-null",), ("y",)]


def test_null_safe_composite_keys(spark):
    s = "a STRING, b STRING, v STRING"
    target = spark.createDataFrame([("x", None, "old"), ("y", "1", "keep")], s)
    batch = spark.createDataFrame([("x", None, "new")], s)
    got = rows(upsert_latest(target, batch, ["a", "b"], [], null_safe_keys=True), "v")
    assert got == [("keep",), ("new",)]


def test_schema_evolution_rules(spark):
    base = spark.createDataFrame([(1, "a")], "id INT, v STRING")
    wider = spark.createDataFrame([(2, "b", "extra")], "id BIGINT, v STRING, added STRING")
    out = union_evolving(base, wider)
    assert out.schema["id"].dataType == T.LongType()
    assert rows(out) == sorted([(1, "a", None), (2, "b", "extra")], key=nkey)
    text_id = spark.createDataFrame([("3", "c")], "id STRING, v STRING")
    with pytest.raises(SchemaDriftError):
        union_evolving(base, text_id)
    converted = union_evolving(base, text_id, conversions={"id": lambda c: c.cast("int")},
                               converted_types={"id": T.IntegerType()})
    assert rows(converted) == [(1, "a"), (3, "c")]


def test_amount_text_conversion(spark):
    cases = [("1234.50", "1234.50"), ("1,234.50", "1234.50"), (" 1234.5 ", "1234.50"),
             ("\t12.345\n", "12.35"), ("-0.005", "-0.01"), ("n/a", None), ("", None), (None, None),
             ("1e3", "1000.00")]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s STRING")
    got = [r[0] for r in df.select(parse_amount(F.col("s"))).collect()]
    assert got == [decimal.Decimal(w) if w else None for _, w in cases]


def test_split_protocol_cases(spark):
    cases = [(None, "", ""), ("", "", ""), ("a.test", "", "a.test"),
             ("https://a.test/?u=http://b", "https", "a.test/?u=http://b"),
             ("  https://a.test ", "  https", "a.test "), ("HTTPS://X", "HTTPS", "X")]
    df = spark.createDataFrame([(c,) for c, _, _ in cases], "w STRING")
    p, u = split_protocol(F.col("w"))
    assert [tuple(r) for r in df.select(p, u).collect()] == [(a, b) for _, a, b in cases]


def test_website_host(spark):
    cases = [(" HTTPS://WWW.Example.org/a?b ", "example.org"), ("ftp://x.test#f", "x.test"),
             ("www.y.test", "y.test"), ("h://", "")]
    df = spark.createDataFrame([(c,) for c, _ in cases], "w STRING")
    assert [r[0] for r in df.select(website_host(F.col("w"))).collect()] == [w for _, w in cases]


def test_log_path_ids(spark):
    # Made-up worker paths: deeper root, missing task marker, '+' ':' and spaces in run ids.
    cases = [
        ("hdfs://nn:8020/logs/w-1/dag_id=d1_____run_id=manual__2024-01-05T02:00:00+00:00"
         "_____task_id=t1_____attempt=2.log", ("w-1", "d1", "manual__2024-01-05T02:00:00+00:00", "t1", 2)),
        ("/a/b/c/d/w-2/dag_id=d2_____run_id=r 1_____attempt=1.log", ("w-2", "d2", "r 1", None, 1)),
        ("dag_id=d3_____run_id=r3_____task_id=t3.log", (None, "d3", "r3", "t3.log", None)),
    ]
    df = spark.createDataFrame([(p,) for p, _ in cases], "p STRING")
    ids = log_path_ids(F.col("p"))
    got = [tuple(r) for r in df.select(*[ids[k] for k in
                                         ["host_name", "dag_id", "run_id", "task_id", "attempt"]]).collect()]
    assert got == [w for _, w in cases]


def test_iso_times(spark):
    cases = [("2024-03-16T13:25:50.980278Z", dt.datetime(2024, 3, 16, 13, 25, 50, 980278)),
             ("2024-03-16T13:25:50+00:00", dt.datetime(2024, 3, 16, 13, 25, 50)),
             ("2024-03-16 13:25:50Z", None), ("2024-13-16T13:25:50Z", None), ("garbage", None),
             (None, None), ("2024-03-16T13:25:50+05:30", None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s STRING")
    assert [r[0] for r in df.select(iso_utc_time(F.col("s"))).collect()] == [w for _, w in cases]


def test_casefold_matches_python(spark):
    words = ["EXCEPTION", "Exception raised", "straße", "STRASSE", "ſtop", "σοφός", "ΣΟΦΟΣ"]
    df = spark.createDataFrame([(w,) for w in words], "w STRING")
    got = [r[0] for r in df.select(casefold(F.col("w"))).collect()]
    assert got == [w.casefold() for w in words]


def test_upsert_result_does_not_depend_on_which_side_rows_start(spark):
    rng = random.Random(11)
    times = rng.sample(range(10_000), 600)
    data = [(rng.randint(1, 60), times[i], f"v{i}") for i in range(600)]
    for trial in range(3):
        rng.shuffle(data)
        cut = rng.randint(50, 550)
        a = spark.createDataFrame(data[:cut], SCHEMA)
        b = spark.createDataFrame(data[cut:], SCHEMA)
        forward = rows(upsert_latest(pick_greatest(a, ["id"], ["t"]), b, ["id"], ["t"]))
        backward = rows(upsert_latest(pick_greatest(b, ["id"], ["t"]), a, ["id"], ["t"]))
        assert forward == backward == rows(pick_greatest(spark.createDataFrame(data, SCHEMA), ["id"], ["t"]))


def test_hours_and_days_ignore_the_session_time_zone(spark):
    from lakeload.functions.times import hour_of

    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        df = spark.createDataFrame([("2024-03-16T13:25:50.5Z",)], "s STRING")
        ts = iso_utc_time(F.col("s"))
        row = df.select(ts.alias("t"), hour_of(ts).alias("h"), F.to_date(ts).alias("d")).collect()[0]
        assert row["t"] == dt.datetime(2024, 3, 16, 13, 25, 50, 500000)
        assert row["h"] == dt.datetime(2024, 3, 16, 13) and row["d"] == dt.date(2024, 3, 16)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)

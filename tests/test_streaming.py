"""Streams: several micro-batches, a stop and restart, and a replayed batch give the batch result."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cardwatch.functions.messages import decode_transactions
from cardwatch.plans.alert_jobs import FRAUD_DASHBOARD_SUMMARY_SQL
from cardwatch.plans import stream_jobs
from cardwatch.plans.message_jobs import DECODED_CTE, MESSAGE_PARSE_OUTCOMES_SQL
from cardwatch.plans.stream_jobs import FOLLOW_UP_FRAUD_ALERTS_SQL, STREAM_DECODE_TO_TABLE_SQL, STREAM_UPSERT_ALERT_STORE_SQL
from cardwatch.schema import ALERT_FIELDS, ALERT_WRITE_SCHEMA, TRANSACTION_FIELDS
from cardwatch.sources.topic import RECORD_ID, stream_topic
from cardwatch.streaming import queries as Q
from cardwatch.streaming.alert_store import AlertStore
from cardwatch.streaming.follow_up import EVENT, first_answers, followed_frauds, start_follow_up
from cardwatch.streaming.payments import payment_profile
from cardwatch.streaming.record_log import RecordLog
from tests.oracle import assert_same, duck


def _split(spark, src, out, order, parts):
    """Write a table as ``parts`` files, in two folders: the first half and the rest."""
    df = spark.read.parquet(src).repartitionByRange(parts, *order)
    first, rest = os.path.join(out, "first"), os.path.join(out, "rest")
    df.write.parquet(first)
    files = sorted(glob.glob(os.path.join(first, "*.parquet")))
    return first, rest, files


def _move_half(first, rest, files):
    # Deliver the second half later, as new files in the watched folder.
    os.makedirs(rest, exist_ok=True)
    later = files[len(files) // 2 :]
    for f in later:
        os.rename(f, os.path.join(rest, os.path.basename(f)))
    return later


@pytest.fixture
def data(root):
    return os.path.join(root, "sf0.01")


def _writes_stream(spark, folder):
    return spark.readStream.schema(ALERT_WRITE_SCHEMA).option("maxFilesPerTrigger", "1").parquet(folder)


def test_upserts_restart_and_retry(spark, data, scratch):
    first, rest, files = _split(spark, os.path.join(data, "alert_writes.parquet"), scratch, ["write_id"], 6)
    later = _move_half(first, rest, files)
    store_path, ck = os.path.join(scratch, "store"), os.path.join(scratch, "ck")
    Q.start_alert_upserts(_writes_stream(spark, first), store_path, ck).awaitTermination()
    # Restart on the same checkpoint after more files arrive.
    for f in later:
        os.rename(os.path.join(rest, os.path.basename(f)), os.path.join(first, os.path.basename(f)))
    Q.start_alert_upserts(_writes_stream(spark, first), store_path, ck).awaitTermination()
    # Replay the last batch: forget its commit so the restart runs it again.
    commits = sorted(glob.glob(os.path.join(ck, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    assert len(commits) >= 4
    os.remove(commits[-1])
    crc = os.path.join(os.path.dirname(commits[-1]), "." + os.path.basename(commits[-1]) + ".crc")
    if os.path.exists(crc):
        os.remove(crc)
    Q.start_alert_upserts(_writes_stream(spark, first), store_path, ck).awaitTermination()
    store = AlertStore(spark, store_path, order=Q.WRITE_ORDER).read().select(*ALERT_FIELDS)
    assert_same(store, duck(data), STREAM_UPSERT_ALERT_STORE_SQL)
    skipped = spark.read.parquet(os.path.join(store_path, "metrics")).agg(F.sum("null_key_writes")).first()[0]
    assert skipped == duck(data).execute("SELECT count(*) FROM alert_writes WHERE time IS NULL OR amount IS NULL").fetchone()[0]


def test_compaction_keeps_the_store(spark, data, scratch):
    first, rest, files = _split(spark, os.path.join(data, "alert_writes.parquet"), scratch, ["write_id"], 4)
    store_path = os.path.join(scratch, "store")
    Q.start_alert_upserts(_writes_stream(spark, first), store_path, os.path.join(scratch, "ck")).awaitTermination()
    store = AlertStore(spark, store_path, order=Q.WRITE_ORDER)
    store.compact(1)
    assert_same(store.read().select(*ALERT_FIELDS), duck(data), STREAM_UPSERT_ALERT_STORE_SQL)
    store.compact(2)
    store.compact(2)  # already folded: nothing to do
    assert_same(store.read().select(*ALERT_FIELDS), duck(data), STREAM_UPSERT_ALERT_STORE_SQL)


def test_streams_compact_as_they_go(spark, data, scratch):
    first, rest, files = _split(spark, os.path.join(data, "alert_writes.parquet"), scratch, ["write_id"], 5)
    store_path = os.path.join(scratch, "store")
    Q.start_alert_upserts(_writes_stream(spark, first), store_path, os.path.join(scratch, "ck"), compact_every=2).awaitTermination()
    assert len(glob.glob(os.path.join(store_path, "snapshot", "upto=*"))) == 2
    store = AlertStore(spark, store_path, order=Q.WRITE_ORDER)
    assert_same(store.read().select(*ALERT_FIELDS), duck(data), STREAM_UPSERT_ALERT_STORE_SQL)


def test_decode_table_stores_each_record_once(spark, data, scratch):
    src = spark.read.parquet(os.path.join(data, "txn_messages.parquet"))
    # Redeliver some records in a later file, as after a restart.
    folder = os.path.join(scratch, "topic")
    src.repartitionByRange(3, "offset").write.parquet(folder)
    src.where("offset % 7 = 0").write.mode("append").parquet(folder)
    table, quarantine = os.path.join(scratch, "table"), os.path.join(scratch, "quarantine")
    q = Q.start_decode_to_table(stream_topic(spark, path=folder, max_files_per_trigger=1), table, quarantine, os.path.join(scratch, "ck"))
    q.awaitTermination()
    got = RecordLog(spark, table).read().select("partition", "offset", *TRANSACTION_FIELDS)
    assert_same(got, duck(data), STREAM_DECODE_TO_TABLE_SQL)
    bad = RecordLog(spark, quarantine).read()
    counts = dict(duck(data).execute(MESSAGE_PARSE_OUTCOMES_SQL).fetchall())
    assert bad.count() == counts["tombstone"] + counts["not_object"]


def test_quality_counts_resume(spark, data, scratch):
    first, rest, files = _split(spark, os.path.join(data, "txn_messages.parquet"), scratch, ["offset"], 4)
    later = _move_half(first, rest, files)
    seen, counts, ck = (os.path.join(scratch, n) for n in ("seen", "counts", "ck"))
    Q.start_quality_counts(stream_topic(spark, path=first, max_files_per_trigger=1), seen, counts, ck).awaitTermination()
    for f in later:
        os.rename(os.path.join(rest, os.path.basename(f)), os.path.join(first, os.path.basename(f)))
    Q.start_quality_counts(stream_topic(spark, path=first, max_files_per_trigger=1), seen, counts, ck).awaitTermination()
    assert_same(Q.running_counts(spark, counts), duck(data), MESSAGE_PARSE_OUTCOMES_SQL)


def test_dashboard_refresh_equals_batch_figures(spark, data, scratch):
    first, rest, files = _split(spark, os.path.join(data, "alert_writes.parquet"), scratch, ["write_id"], 3)
    figs = os.path.join(scratch, "figures")
    q = Q.start_dashboard_refresh(
        _writes_stream(spark, first), os.path.join(scratch, "store"), figs, os.path.join(scratch, "ck"), every="1 second"
    )
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    latest = Q.latest_figures(spark, figs)
    assert latest.select("refreshed_at").first()[0] is not None
    assert_same(latest.drop("refreshed_at"), duck(data), FRAUD_DASHBOARD_SUMMARY_SQL)
    assert spark.read.parquet(figs).select("batch_id").distinct().count() >= 1


def test_hand_written_alerts(spark, scratch):
    # Seven made-up alerts in write order; later writes to a key replace earlier ones.
    rows = [
        (1, 0, 10.0, 5.0, 0.9, 1.0, 1.0),
        (2, 0, 10.0, 5.0, 0.3, 0.0, 1.0),
        (3, 1, 10.0, 7.0, 0.8, 1.0, 0.0),
        (4, 1, 20.0, 100.0, 0.95, 1.0, None),
        (7, 2, 10.0, 6.0, 0.6, 1.0, 1.0),
        (8, 2, None, 6.0, 0.6, 1.0, 1.0),
    ]
    df = spark.createDataFrame(rows, "write_id long, batch_id long, time double, amount double, fraud_probability double, prediction double, clazz double")
    df = df.withColumn("write_ts", F.timestamp_seconds(F.col("write_id")))
    store = AlertStore(spark, os.path.join(scratch, "store"), order=Q.WRITE_ORDER)
    for b in range(3):
        skipped = store.write_batch(df.where(F.col("batch_id") == b), b)
    assert skipped == 1
    from cardwatch.operators.reports import chronological, dashboard_summary
    from cardwatch.operators.store import predicted_feed

    resolved = store.read()
    assert sorted(r.fraud_probability for r in resolved.collect()) == [0.3, 0.6, 0.8, 0.95]
    feed = predicted_feed(resolved)
    order = [(r.time, r.amount) for r in chronological(feed).orderBy("pos").collect()]
    assert order == [(10.0, 6.0), (10.0, 7.0), (20.0, 100.0)]
    s = dashboard_summary(feed).collect()[0]
    assert s.total == 3 and round(s.avg_probability, 6) == 0.783333 and round(s.avg_amount, 6) == 37.666667
    assert (s.max_amount, s.last_time) == (100.0, 20.0)
    empty = dashboard_summary(feed.where("false")).collect()[0]
    assert (empty.total, empty.avg_probability, empty.avg_amount, empty.max_amount, empty.last_time) == (0, None, None, 0.0, 0.0)


def test_scoring_stream_restart_equals_batch(spark, root, scratch):
    from cardwatch.operators import model as Mo
    from cardwatch.operators.store import latest_per_key
    from cardwatch.plans.model_jobs import train_model
    from cardwatch.sources.topic import distinct_records
    from cardwatch.sources.tables import read_table

    data = os.path.join(root, "sf0.01")
    model_path = os.path.join(scratch, "model")
    train_model(spark, read_table(spark, data, "txn_history"), model_path)
    model = Mo.load_model(model_path)
    first, rest, files = _split(spark, os.path.join(data, "txn_messages.parquet"), scratch, ["offset"], 4)
    later = _move_half(first, rest, files)
    store_path, ck = os.path.join(scratch, "store"), os.path.join(scratch, "ck")

    def run():
        q = Q.start_alert_scoring(stream_topic(spark, path=first, max_files_per_trigger=1), model, store_path, ck, preview_rows=0)
        q.awaitTermination()

    run()
    for f in later:
        os.rename(os.path.join(rest, os.path.basename(f)), os.path.join(first, os.path.basename(f)))
    run()
    commits = sorted(glob.glob(os.path.join(ck, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    os.remove(commits[-1])
    crc = os.path.join(os.path.dirname(commits[-1]), "." + os.path.basename(commits[-1]) + ".crc")
    if os.path.exists(crc):
        os.remove(crc)
    run()
    streamed = AlertStore(spark, store_path, order=Q.RECORD_ORDER).read().select(*ALERT_FIELDS)

    records = distinct_records(spark.read.parquet(os.path.join(data, "txn_messages.parquet")))
    decoded = decode_transactions(records, keep=[*RECORD_ID, "timestamp"])
    alerts = Q.alert_candidates(decoded, model).where(F.col("time").isNotNull() & F.col("amount").isNotNull())
    batch = latest_per_key(alerts, ["time", "amount"], Q.RECORD_ORDER, ["fraud_probability", "prediction", "clazz"])
    diff = streamed.exceptAll(batch.select(*ALERT_FIELDS)).count() + batch.select(*ALERT_FIELDS).exceptAll(streamed).count()
    assert diff == 0 and streamed.count() > 0


def test_empty_input_gives_empty_results(spark, root, scratch):
    from cardwatch.plans import stream_jobs as S

    empty = os.path.join(scratch, "data")
    for t in ("txn_messages", "alert_writes"):
        spark.read.parquet(os.path.join(root, "sf0.001", f"{t}.parquet")).limit(0).write.parquet(os.path.join(scratch, "tmp", t))
        os.makedirs(empty, exist_ok=True)
        src = glob.glob(os.path.join(scratch, "tmp", t, "*.parquet"))[0]
        os.rename(src, os.path.join(empty, f"{t}.parquet"))
    assert S.stream_decode_to_table(spark, empty).count() == 0
    assert S.stream_upsert_alert_store(spark, empty).count() == 0
    figures = S.refresh_dashboard_stream(spark, empty, every="1 second").collect()[0]
    assert (figures.total, figures.max_amount, figures.last_time) == (0, 0.0, 0.0)
    counts = {r.outcome: r.records for r in S.stream_message_quality_counts(spark, empty).collect()}
    assert set(counts.values()) == {0} and len(counts) == 5


def test_streams_read_tables_of_one_file_and_of_many(spark, root, scratch):
    table = spark.read.parquet(f"{root}/sf0.001/txn_messages.parquet")
    counts = []
    for name, parts in (("one", 1), ("many", 3)):
        table.repartition(parts).write.parquet(f"{scratch}/{name}/txn_messages.parquet")
        counts.append(stream_jobs.stream_decode_to_table(spark, f"{scratch}/{name}").count())
    assert counts[0] == counts[1] == stream_jobs.stream_decode_to_table(spark, f"{root}/sf0.001").count() > 0


def test_interrupted_compaction_is_replaced(spark, scratch):
    store = AlertStore(spark, f"{scratch}/store", order=["seq"])
    row = spark.createDataFrame([(1.0, 2.0, 0.9, 1.0, None, 1)], "time double, amount double, fraud_probability double, prediction double, clazz double, seq int")
    store.write_batch(row, 0)
    # A snapshot that a stopped run left half-written: no rows, never marked as finished.
    row.limit(0).write.parquet(f"{store.snapshot_path}/upto=0")
    assert store.read().count() == 1
    store.compact(0)
    assert store.read().count() == 1


def _deliver_old(spark, rows, folder, scratch):
    # As a copy that keeps its times: the file's modification time lies years back.
    rows.coalesce(1).write.parquet(f"{scratch}/old")
    (old,) = glob.glob(f"{scratch}/old/*.parquet")
    os.utime(shutil.copy(old, folder), (1e9, 1e9))


@pytest.mark.parametrize("table, job, key", [
    ("txn_messages", stream_jobs.stream_decode_to_table, ["topic", "partition", "offset"]),
    ("alert_writes", stream_jobs.stream_upsert_alert_store, ["write_id"]),
])
def test_restarted_streams_read_old_files(spark, root, scratch, table, job, key):
    rows = spark.read.parquet(f"{root}/sf0.001/{table}.parquet")
    early = F.pmod(F.xxhash64(*key), F.lit(2)) == 0
    folder = f"{scratch}/data/{table}.parquet"
    rows.where(early).coalesce(1).write.parquet(folder)
    before = job(spark, f"{scratch}/data", out=f"{scratch}/out").count()
    _deliver_old(spark, rows.where(~early), folder, scratch)
    after = job(spark, f"{scratch}/data", out=f"{scratch}/out")
    assert after.count() > before
    assert_same(after, duck(f"{root}/sf0.001"), {"txn_messages": STREAM_DECODE_TO_TABLE_SQL, "alert_writes": STREAM_UPSERT_ALERT_STORE_SQL}[table])


def test_every_record_is_accounted_for_once(spark, root, scratch, capsys):
    table = spark.read.parquet(f"{root}/sf0.01/txn_messages.parquet")
    folder = f"{scratch}/data/txn_messages.parquet"
    os.makedirs(f"{scratch}/data")
    spark.read.parquet(f"{root}/sf0.01/txn_history.parquet").write.parquet(f"{scratch}/data/txn_history.parquet")
    table.repartition(2).write.parquet(folder)
    job = lambda: stream_jobs.account_for_stream_records(spark, f"{scratch}/data", f"{scratch}/model", f"{scratch}/out")
    first = {r.outcome: tuple(r)[1:] for r in job().collect()}
    assert capsys.readouterr().out.count("only showing top 20 rows") == 1  # the preview of a batch
    # The whole topic is delivered again after a restart, alerts without a key included.
    table.write.mode("append").parquet(folder)
    assert {r.outcome: tuple(r)[1:] for r in job().collect()} == first

    assert sum(n for n, _ in first.values()) == table.select(*RECORD_ID).distinct().count()
    assert first["null_key"][0] > 0 and first["cleared"][1] == 0
    store = AlertStore(spark, f"{scratch}/out/alert_store", order=Q.RECORD_ORDER).read()
    assert first["stored"] == (store.count(), store.where("clazz = 1").count())
    fraud = duck(f"{root}/sf0.01").execute("WITH " + DECODED_CTE + 'SELECT count(*) FROM out WHERE "Class" = 1').fetchone()[0]
    assert sum(n for _, n in first.values()) == fraud


def test_streamed_scores_equal_batch_scores(spark, root, scratch):
    from cardwatch.operators import model as Mo
    from cardwatch.plans.model_jobs import saved_model

    data = f"{root}/sf0.01"
    model = saved_model(spark, data, f"{scratch}/model")
    decoded = decode_transactions(spark.read.parquet(f"{data}/txn_messages.parquet"), keep=[*RECORD_ID, "timestamp"]).distinct()
    scored = stream_jobs.stream_score_messages(spark, data, f"{scratch}/model")
    same = lambda a, b: a.count() > 0 and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    assert same(scored, Mo.score(model, decoded).select(*scored.columns))
    alerts = stream_jobs.stream_alert_candidates(spark, data, f"{scratch}/model")
    assert same(alerts, scored.where("prediction = 1 or Class = 1").select(
        "partition", "offset", F.col("Time").alias("time"), F.col("Amount").alias("amount"), "fraud_probability", "prediction", F.col("Class").alias("clazz")
    ))


def test_payment_profile_stays_exact_over_redeliveries(spark, root, scratch):
    table = spark.read.parquet(f"{root}/sf0.01/txn_messages.parquet")
    table.where("offset % 2 = 0").write.parquet(f"{scratch}/data/txn_messages.parquet")
    stream_jobs.live_payment_profile(spark, f"{scratch}/data", out=f"{scratch}/out")
    table.write.mode("append").parquet(f"{scratch}/data/txn_messages.parquet")
    out = {r.hour: r for r in stream_jobs.live_payment_profile(spark, f"{scratch}/data", out=f"{scratch}/out").collect()}
    paid = "WITH " + DECODED_CTE + 'SELECT floor("Time" / 3600), "Time", "Amount" FROM out WHERE isfinite("Time") AND isfinite("Amount")'
    hours = {None: []}
    for hour, time, amount in duck(f"{root}/sf0.01").execute(paid).fetchall():
        hours.setdefault(hour, []).append((time, amount))
        hours[None].append((time, amount))
    assert out.keys() == hours.keys()
    for hour, keys in hours.items():
        r, n, distinct = out[hour], len(keys), len(set(keys))
        assert r.payments == n and abs(r.distinct_keys - distinct) <= max(1, 0.05 * distinct)
        for p, value in ((0.5, r.median_amount), (0.95, r.p95_amount), (0.99, r.p99_amount)):
            assert sum(a < value for _, a in keys) <= (p + 0.005) * n and sum(a <= value for _, a in keys) >= (p - 0.005) * n
    span = payment_profile(spark, f"{scratch}/out/summaries", first_hour=10, last_hour=12).collect()
    assert {r.hour: r.payments for r in span} == {h: len(hours[h]) for h in (10, 11, 12)} | {None: sum(len(hours[h]) for h in (10, 11, 12))}
    spark.createDataFrame([], table.schema).write.parquet(f"{scratch}/none/txn_messages.parquet")
    assert [tuple(r) for r in stream_jobs.live_payment_profile(spark, f"{scratch}/none").collect()] == [(None, 0, 0, None, None, None)]


def test_a_broken_store_is_not_an_empty_one(spark, scratch):
    assert AlertStore(spark, f"{scratch}/none", order=["seq"]).read().count() == 0
    os.makedirs(f"{scratch}/store/log/batch_id=0")
    with open(f"{scratch}/store/log/batch_id=0/part.parquet", "w") as f:
        f.write("this is no table")
    with pytest.raises(Exception) as error:
        AlertStore(spark, f"{scratch}/store", order=["seq"]).read().count()
    assert not isinstance(error.value, AnalysisException) or error.value.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


@pytest.mark.parametrize("late_hours", [24 * 366, 0])
def test_frauds_are_followed_to_their_alerts(spark, root, scratch, late_hours):
    # In order of time, no row is late: frauds can be settled as soon as their six hours are over.
    data, tables = f"{root}/sf0.01", {}
    for table, at in (("txn_messages", "timestamp"), ("alert_writes", "write_ts")):
        rows = spark.read.parquet(f"{data}/{table}.parquet")
        halves = rows.groupBy().agg(F.expr(f"percentile_approx({at}, 0.5)")).first()[0]
        tables[table] = rows, F.col(at) <= F.lit(halves)
        rows.where(tables[table][1]).write.parquet(f"{scratch}/{table}")
    run = lambda: start_follow_up(
        stream_topic(spark, path=f"{scratch}/txn_messages"), _writes_stream(spark, f"{scratch}/alert_writes"),
        f"{scratch}/out", f"{scratch}/ck", late_hours=late_hours, trigger={"availableNow": True},
    ).awaitTermination()
    if late_hours:
        run()
    for table, (rows, early) in tables.items():
        rows.where(~early).write.mode("append").parquet(f"{scratch}/{table}")
    tables["txn_messages"][0].where("offset % 3 = 0").write.mode("append").parquet(f"{scratch}/txn_messages")
    run()
    run()
    assert_same(followed_frauds(spark, f"{scratch}/out").drop("topic"), duck(data), FOLLOW_UP_FRAUD_ALERTS_SQL)


def test_frauds_are_answered_within_six_hours(spark):
    at = lambda hours: dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hours)
    frauds = [("t", 0, i, 1.0, amount, at(sent), False) for i, (amount, sent) in enumerate([(5.0, 1.5), (5.0, 2), (6.0, 1.25), (7.0, 1), (8.0, 3.5)])]
    writes = [(None, None, None, 1.0, amount, at(when), True) for amount, when in [(5.0, 1.4), (5.0, 2), (5.0, 3), (6.0, 7.25), (7.0, 7.001), (8.0, 3.4)]]
    out = first_answers(spark.createDataFrame(frauds + writes, EVENT)).select("offset", F.unix_seconds("alerted_at").alias("at")).collect()
    assert {r.offset: r.at for r in out} == {0: at(2).timestamp(), 1: at(2).timestamp(), 2: at(7.25).timestamp(), 3: None, 4: None}

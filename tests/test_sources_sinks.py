"""Sources and sinks: the CSV file read, topic publishing, JSON export and the keyed split."""

from __future__ import annotations

import json
import math
import os

from pyspark.sql import functions as F

from cardwatch.functions.messages import decode_transactions
from cardwatch.operators.history import train_test_split
from cardwatch.plans import alert_jobs, stream_jobs
from cardwatch.sources.csv_export import read_csv_export
from cardwatch.schema import TRANSACTION_FIELDS
from tests.oracle import duck


def test_csv_file_read_infers_types(spark, scratch):
    path = os.path.join(scratch, "export.csv")
    with open(path, "w") as f:
        f.write('"Time","V1","Amount","Class"\n0,0.5,1,"0"\n1e+05,-1.25,2.5,"1"\n')
    df = read_csv_export(spark, path)
    types = dict(df.dtypes)
    assert types == {"Time": "double", "V1": "double", "Amount": "double", "Class": "int"}
    assert [r.Time for r in df.collect()] == [0.0, 100000.0]


def test_replay_round_trips_history(spark, root, scratch):
    data = os.path.join(root, "odd")
    msgs = stream_jobs.replay_history_to_topic(spark, data, out=os.path.join(scratch, "topic"))
    assert msgs.where(F.col("key").isNotNull()).count() == 0
    topic = spark.read.parquet(os.path.join(scratch, "topic"))
    back = decode_transactions(topic, keep=["partition", "offset"])
    assert back.where(~F.col("is_object")).count() == 0
    # Every value reads back exactly, NaN as null; compare as multisets of rows.
    def norm(row):
        return tuple(None if (v is None or (isinstance(v, float) and math.isnan(v))) else float(v) for v in row)

    got = sorted((norm([r[c] for c in TRANSACTION_FIELDS]) for r in back.collect()), key=repr)
    want = sorted((norm(r) for r in duck(data).execute("SELECT * FROM txn_history").fetchall()), key=repr)
    assert got == want
    # Every message names all 31 fields.
    sample = json.loads(msgs.first().value.decode("utf-8"))
    assert list(sample) == TRANSACTION_FIELDS


def test_export_writes_every_field(spark, root, scratch):
    data = os.path.join(root, "odd")
    out = os.path.join(scratch, "feed")
    listed = alert_jobs.export_fraud_feed(spark, data, out=out)
    lines = [json.loads(line) for f in sorted(os.listdir(out)) if f.endswith(".json") for line in open(os.path.join(out, f))]
    assert len(lines) == listed.count()
    assert lines == sorted(lines, key=lambda o: (o["time"], o["amount"]))
    assert all(set(o) == {"time", "amount", "fraud_probability", "prediction", "clazz"} for o in lines)
    assert any(o["clazz"] is None for o in lines)


def test_keyed_split_ignores_partitioning(spark):
    df = spark.range(5000).withColumnRenamed("id", "txn_id")
    a = train_test_split(df.repartition(3), key="txn_id").where("is_train").select("txn_id")
    b = train_test_split(df.repartition(11), key="txn_id").where("is_train").select("txn_id")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    share = a.count() / 5000
    assert abs(share - 0.7) <= 5 * math.sqrt(0.21 / 5000)

"""Topic jobs against their reference SQL, on clean and dirty tables."""

from __future__ import annotations

import os

import pytest

from cardwatch.plans import message_jobs as J
from tests.oracle import assert_same, duck, rows_of_sql

CASES = [
    (J.read_message_topic, J.READ_MESSAGE_TOPIC_SQL),
    (J.decode_transaction_messages, J.DECODE_TRANSACTION_MESSAGES_SQL),
    (J.message_parse_outcomes, J.MESSAGE_PARSE_OUTCOMES_SQL),
    (J.quarantine_bad_messages, J.QUARANTINE_BAD_MESSAGES_SQL),
    (J.collapse_producer_retries, J.COLLAPSE_PRODUCER_RETRIES_SQL),
    (J.top_transaction_keys, J.TOP_TRANSACTION_KEYS_SQL),
    (J.labelled_message_balance, J.LABELLED_MESSAGE_BALANCE_SQL),
    (J.unalerted_labelled_fraud, J.UNALERTED_LABELLED_FRAUD_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, root, sf, job, sql):
    data_dir = os.path.join(root, sf)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_distinct_keys_estimate_within_two_percent(spark, root, sf):
    data_dir = os.path.join(root, sf)
    est = J.approx_distinct_message_keys(spark, data_dir).collect()[0]["distinct_keys"]
    exact = rows_of_sql(duck(data_dir), J.EXACT_DISTINCT_MESSAGE_KEYS_SQL)[0][0]
    assert abs(est - exact) <= 0.02 * exact


def test_one_parse_per_record(spark, root):
    # The flattened parse must survive a filter on the fields without being repeated per field.
    from cardwatch.operators.messages import decoded_records
    from cardwatch.sources.tables import read_table

    df = decoded_records(read_table(spark, os.path.join(root, "sf0.001"), "txn_messages")).where("outcome = 'scorable'")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 2  # the fields, and the members of the few texts that hold a NaN

"""Change envelopes with made-up faults: broken JSON, wrong types, values out of range."""

import pytest
from pyspark.sql import functions as F

from tidemark.operators.changes import decode_changes, quarantine_rejects

FIELDS = ["op", "has_after", "event_id", "content_id", "user_id", "event_type", "event_ts_text", "duration_ms", "device"]
NOTHING = (None, False, None, None, None, None, None, None, None)

CASES = {
    "whole": ('{"op":"c","after":{"id":5,"duration_ms":7,"device":" é "}}', ("c", True, 5, None, None, None, None, 7, " é "), False),
    "single quotes": ("{'op':'c','after':{'id':5}}", NOTHING, True),
    "text behind": ('{"op":"c","after":{"id":5}} more', NOTHING, True),
    "another element behind": ('{"op":"c"},"end"', NOTHING, True),
    "cut off": ('{"op":"c","after":{"id":5', NOTHING, True),
    "empty": ("", NOTHING, True),
    "no value": (None, NOTHING, False),
    "no object": ("[1]", NOTHING, False),
    "number as text": ('{"op":"c","after":{"id":"5","user_id":6}}', ("c", True, None, None, 6, None, None, None, None), False),
    "text as number": ('{"op":7,"after":{"event_type":5,"event_ts":1,"device":{"a":1}}}', (None, True, *[None] * 7), False),
    "out of range": (
        '{"op":"c","after":{"id":99999999999999999999,"duration_ms":3000000000,"user_id":1}}',
        ("c", True, None, None, 1, None, None, None, None),
        False,
    ),
    "after is a list": ('{"op":"u","after":[]}', ("u", *NOTHING[1:]), False),
    "after is null": ('{"op":"d","after":null}', ("d", *NOTHING[1:]), False),
    "wrapped": ('{"schema":{},"payload":{"op":"c","after":{"id":5}}}', NOTHING, False),
}


@pytest.fixture(scope="module")
def topic(spark):
    rows = [(None if v is None else v.encode(), i) for i, (v, *_) in enumerate(CASES.values())]
    df = spark.createDataFrame(rows, "value binary, offset long")
    return df.select("value", F.lit("t").alias("topic"), F.lit(0).alias("partition"), "offset", F.current_timestamp().alias("timestamp"))


def test_each_fault_stays_where_it_is(topic):
    rows = decode_changes(topic).orderBy("offset").select(*FIELDS, "corrupt").collect()
    assert {n: (tuple(r)[:-1], r["corrupt"]) for n, r in zip(CASES, rows, strict=True)} == {
        n: (fields, corrupt) for n, (_, fields, corrupt) in CASES.items()
    }


def test_reject_reasons_follow(topic):
    names = list(CASES)
    reasons = {names[r["offset"]]: r["reject_reason"] for r in quarantine_rejects(topic).collect()}
    broken = {n: "corrupt_json" for n, (_, _, corrupt) in CASES.items() if corrupt}
    missing = {"whole": "missing_content_id", "number as text": "missing_event_id", "out of range": "missing_event_id"}
    assert reasons == broken | missing


def test_values_are_parsed_once(topic):
    plan = decode_changes(topic).where("op = 'c' AND event_id > 1")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1

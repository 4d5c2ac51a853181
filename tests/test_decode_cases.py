"""Payloads, made up for the test, that must not decode, or only in part."""

from __future__ import annotations

from datetime import datetime

import pytest

from netmeter.functions.decode import decoded_columns

EVENT = '{"timestamp":"2026-09-15T10:00:00Z","id":"a","antenna_id":"b","bytes":3,"app":"c"}'
TIME = "2026-09-15T10:00:00Z"
WHOLE = (datetime(2026, 9, 15, 10), "a", "b", 3, "c")
NOTHING = (None,) * 5
WITHOUT_TIME = (None, *WHOLE[1:])


@pytest.mark.parametrize(
    "payload, event",
    [
        (EVENT, WHOLE),
        (f"  {EVENT} \n", WHOLE),
        (EVENT.replace(TIME, "2026-09-15T12:00:00.000000+02:00"), WHOLE),
        (EVENT.replace(TIME, "2026-09-15T10:00Z"), WHOLE),
        (EVENT.replace(TIME, "2026-09-15T10:00:00.000000789Z"), WHOLE),
        (EVENT.replace(TIME, "2026-09-15T12:00:00+0200"), WHOLE),
        (EVENT.replace(TIME, "2026-09-15T12:00:00+02"), WHOLE),
        (EVENT.replace(TIME, "2026-09-15T15:30+05:30"), WHOLE),
        (EVENT.replace(TIME, "20260915T100000Z"), WHOLE),
        (EVENT.replace(TIME, "2026-09-15T05:00:00,000-05"), WHOLE),
        (EVENT.replace(TIME, "2026-09-15T25:00:00+02"), WITHOUT_TIME),
        (EVENT.replace(TIME, "2026-09-15T10:00"), WITHOUT_TIME),
        (EVENT.replace("}", ',"diag":{"a":[{}]}}'), WHOLE),
        (EVENT.replace(TIME, "2026"), WITHOUT_TIME),
        (EVENT.replace(TIME, "12:30"), WITHOUT_TIME),
        (EVENT.replace(TIME, "2026-09-15T10:00:00"), WITHOUT_TIME),
        (EVENT.replace(TIME, "1789000000"), WITHOUT_TIME),
        (EVENT + " x", NOTHING),
        (EVENT + "] x", NOTHING),
        (EVENT + EVENT, NOTHING),
        (f"{EVENT},{EVENT}", NOTHING),
        (EVENT.replace('"', "'"), NOTHING),
        (f"[{EVENT}]", NOTHING),
        (EVENT[:-1], NOTHING),
        ("", NOTHING),
        (None, NOTHING),
    ],
)
def test_payload(spark, payload, event):
    row = spark.createDataFrame([(payload,)], "value string").select(decoded_columns("value")).first()
    assert tuple(row) == event

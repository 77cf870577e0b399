"""Rows from the properties of events, and active users from daily states."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from linewise.functions.json_text import object_entries
from linewise.plans.events import active_users_job, daily_users_job, event_prop_entries_job


def test_one_row_per_property(spark):
    # Invented property objects, with every kind of value and text that is no object.
    props = ['{"k": 69}', '{"a": "x\\"y", "b": null, "c": true, "d": {"e": [1, 2]}, "k": 1.5}', '{"a": 1, "a": 2}',
             "{}", None, "[1]", "no json", '{"k": 69}']
    df = spark.createDataFrame(list(enumerate(props)), "event_id bigint, props string")
    found = Counter(tuple(r) for r in event_prop_entries_job(df).collect())
    assert found == Counter([
        (0, "k", "69"), (1, "a", 'x"y'), (1, "b", None), (1, "c", "true"), (1, "d", '{"e":[1,2]}'), (1, "k", "1.5"),
        (2, "a", "2"), (7, "k", "69"),
    ])


@pytest.mark.parametrize(
    "text, entries",
    [
        ('{"a": 1.50, "b": 1E5, "c": 12345678901234567890.10, "d": -0}',
         {"a": "1.50", "b": "1E5", "c": "12345678901234567890.10", "d": "-0"}),
        ('{"a": ' + "9" * 5000 + "}", {"a": "9" * 5000}),
        (' {"a" : { "b c" : [ 1.0 , "x  \\" y" ] , "d":\n2.50 } } ', {"a": '{"b c":[1.0,"x  \\" y"],"d":2.50}'}),
        ('{"a": [1 ], "b": "}", "a": 2}', {"a": "2", "b": "}"}),
        ('{"a": 2, "a": [1 , 2]}', {"a": "[1,2]"}),
        ('{"\\u0061": "\\u00e9\\n", "": false}', {"a": "é\n", "": "false"}),
        ('{"a": "\\ud83d\\ude00", "b": "x\\ud800"}', {"a": "😀", "b": "x�"}),
        ('{"a": 1} x', {}),
        ('{"a": 1}}', {}),
        ('{"a": NaN}', {}),
        ('{"a": 01}', {}),
        ("{'a': 1}", {}),
        ('{"a": 1,}', {}),
        ('"a"', {}),
        ("", {}),
        (None, {}),
    ],
)
def test_values_stay_as_written(text, entries):
    assert object_entries(text) == entries


def test_active_users_merge_from_daily_states(spark):
    pick = random.Random(2)
    users = [0, -1, -40_000, 1, 32_768, 32_769, 2**40, *range(100, 160)]
    days = [dt.datetime(2024, 1, 30, 23, 59, 59) + dt.timedelta(hours=9 * i) for i in range(20)]
    rows = [(pick.choice(days), pick.choice(users)) for _ in range(400)] + [(None, 5), (days[0], None)]
    daily = daily_users_job(spark.createDataFrame(rows + rows[:50], "ts timestamp_ntz, user_id bigint"))
    known = {(t.date(), u) for t, u in rows if t and u is not None}
    monthly = Counter(("month", d) for d, _ in {(d.replace(day=1), u) for d, u in known})
    want = Counter(("day", d) for d, _ in known) | monthly
    assert {(r.period, r.start): r.n_users for r in active_users_job(daily).collect()} == want

"""Jobs over events: their properties, and the users active in a period."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.functions.json_text import object_entries
from linewise.operators.custom import udtf_rows
from linewise.plans.publish import write_table
from linewise.sources.paths import fresh_dir
from linewise.sources.tables import read_table


def event_prop_entries_job(events: DataFrame) -> DataFrame:
    """event_id, name, value: one row per entry of the JSON object in ``props``.

    Values are text, numbers exactly as written (see
    :func:`linewise.functions.json_text.object_entries`).  A null, an empty
    object or text that is no JSON object gives no rows.
    """

    def entries(event: dict) -> Iterator[tuple]:
        for name, value in object_entries(event["props"]).items():
            yield event["event_id"], name, value

    filled = events.where("props is not null")
    return udtf_rows(filled, entries, "event_id bigint, name string, value string", ["event_id", "props"])


def daily_users_job(events: DataFrame) -> DataFrame:
    """day, bucket and users: each day's active users as bitmaps of 32,768 ids.

    States of several days merge with ``bitmap_or_agg`` and count exactly.  They
    are small where user ids are given out in sequence: a bucket takes 4 KB
    however few of its users are active.
    """
    seen = events.where("ts is not null and user_id is not null")
    return seen.groupBy(
        F.to_date("ts").alias("day"), F.bitmap_bucket_number("user_id").alias("bucket")
    ).agg(F.bitmap_construct_agg(F.bitmap_bit_position("user_id")).alias("users"))


def active_users_job(daily: DataFrame) -> DataFrame:
    """period ('day' or 'month'), start and n_users, from the states of :func:`daily_users_job` alone."""

    def counted(states: DataFrame, period: str) -> DataFrame:
        n_users = F.sum(F.bitmap_count("users")).alias("n_users")
        return states.groupBy(F.lit(period).alias("period"), F.col("day").alias("start")).agg(n_users)

    month = F.to_date(F.trunc("day", "month")).alias("day")
    monthly = daily.groupBy(month, "bucket").agg(F.bitmap_or_agg("users").alias("users"))
    return counted(daily, "day").unionByName(counted(monthly, "month"))


def event_prop_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per property of every event."""
    return event_prop_entries_job(read_table(spark, base_dir, "events", ["event_id", "props"]))


def events_active_users(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct active users per day and month; the daily states are stored under ``daily``."""
    out = out_dir or fresh_dir(spark, "events_active_users")
    daily = write_table(daily_users_job(read_table(spark, base_dir, "events", ["ts", "user_id"])), f"{out}/daily")
    return active_users_job(daily)

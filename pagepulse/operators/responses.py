"""Response bodies of the query service, as nested columns and as JSON text.

The nested forms keep Spark types (arrays of maps and structs); the JSON forms
serialize them with ``to_json``. Lists are built with ``collect_list`` over a
struct whose leading fields are the sort key, sorted with ``array_sort``, and
then stripped of the key with ``transform``, so the order never depends on
shuffle order. Times are shown as ``HH:mm`` labels for window bounds and as
``yyyy-MM-dd'T'HH:mm:ss`` (UTC, no zone) for creation times.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepulse.functions.time import hour_label, report_window, ts

TIMESTAMP_TEXT = "yyyy-MM-dd'T'HH:mm:ss"

# Null fields are written as JSON null rather than left out.
JSON_OPTIONS = {"ignoreNullFields": "false"}


def json_text(col: Column | str) -> Column:
    return F.to_json(col, JSON_OPTIONS)


def timestamp_text(col: Column) -> Column:
    return F.date_format(col, TIMESTAMP_TEXT)


def nest_hourly_rows(hourly: DataFrame) -> DataFrame:
    """Per non-empty hour: the hour, its labels and a by-site list of one-entry ``{domain: count}`` maps."""
    per_hour = hourly.groupBy("hour_bucket").agg(
        F.array_sort(F.collect_list(F.struct("domain", "page_count"))).alias("entries")
    )
    return per_hour.select(
        "hour_bucket",
        hour_label(F.col("hour_bucket")).alias("time_start"),
        hour_label(F.col("hour_bucket") + F.expr("INTERVAL 1 HOUR")).alias("time_end"),
        F.transform("entries", lambda e: F.create_map(e["domain"], e["page_count"])).alias("statistics"),
    )


def nest_hourly(hourly: DataFrame) -> DataFrame:
    """The hourly-stats body rows, in hour order."""
    return nest_hourly_rows(hourly).orderBy("hour_bucket").drop("hour_bucket")


def nest_bot(bots: DataFrame, as_of: str | datetime) -> DataFrame:
    """One envelope row: window labels and the by-site bot counts; ``[]`` when empty."""
    start, end = report_window(as_of)
    return bots.agg(
        F.array_sort(F.collect_list(F.struct("domain", "created_by_bots"))).alias("statistics")
    ).select(
        hour_label(ts(start)).alias("time_start"),
        hour_label(ts(end)).alias("time_end"),
        F.col("statistics").cast("array<struct<domain:string,created_by_bots:bigint>>").alias("statistics"),
    )


def top_user_entry() -> Column:
    """Rank key first (most pages, user id, name with null first), then the body fields."""
    return F.struct(
        (-F.col("page_count")).alias("k_count"),
        F.col("user_id").alias("k_user"),
        F.col("user_name").alias("k_name"),
        F.col("user_id").cast("string").alias("user_id"),
        F.col("user_name").alias("user_name"),
        F.col("page_count").alias("page_count"),
        F.col("page_titles").alias("page_titles"),
    )


def nest_top(top: DataFrame, as_of: str | datetime) -> DataFrame:
    """One envelope row: window labels and the ranked creators, user ids as text."""
    start, end = report_window(as_of)
    ranked = F.array_sort(F.collect_list(top_user_entry()))
    body = F.transform(
        ranked,
        lambda e: F.struct(
            e["user_id"].alias("user_id"),
            e["user_name"].alias("user_name"),
            e["page_count"].alias("page_count"),
            e["page_titles"].alias("page_titles"),
        ),
    )
    return top.agg(body.alias("top_users")).select(
        hour_label(ts(start)).alias("time_start"),
        hour_label(ts(end)).alias("time_end"),
        F.col("top_users")
        .cast("array<struct<user_id:string,user_name:string,page_count:bigint,page_titles:array<string>>>")
        .alias("top_users"),
    )


def hourly_body(hourly: DataFrame) -> DataFrame:
    """JSON array of the hourly envelopes of an hourly report, in hour order.

    Maps cannot be ordered, so each hour is serialized first and the texts are
    ordered by hour and joined into the array.
    """
    entry = F.struct(
        F.col("hour_bucket").alias("k"), json_text(F.struct("time_start", "time_end", "statistics")).alias("v")
    )
    texts = nest_hourly_rows(hourly).agg(F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["v"]).alias("texts"))
    return texts.select(F.concat(F.lit("["), F.array_join("texts", ","), F.lit("]")).alias("body"))


def object_body(response: DataFrame) -> DataFrame:
    """JSON object of a one-row envelope."""
    return response.select(json_text(F.struct(*response.columns)).alias("body"))


def category_a_bodies(hourly: DataFrame, bot_response: DataFrame, top_response: DataFrame) -> DataFrame:
    """The three report endpoint bodies as ``(endpoint, body)``, from the hourly report and two envelopes."""
    return (
        hourly_body(hourly)
        .select(F.lit("/category-a/domain-hourly-stats").alias("endpoint"), "body")
        .unionByName(object_body(bot_response).select(F.lit("/category-a/bot-creation-stats").alias("endpoint"), "body"))
        .unionByName(object_body(top_response).select(F.lit("/category-a/top-users").alias("endpoint"), "body"))
    )


def domains_body(domains: DataFrame) -> DataFrame:
    return domains.agg(json_text(F.array_sort(F.collect_list("domain"))).alias("body"))


def pages_by_user_body(pages: DataFrame) -> DataFrame:
    entry = F.struct(
        F.col("created_at").alias("k_time"),
        F.col("page_id").alias("k_page"),
        F.struct(
            "page_id", "title", "domain", timestamp_text(F.col("created_at")).alias("timestamp")
        ).alias("v"),
    )
    listed = F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["v"])
    return pages.agg(json_text(listed).alias("body"))


def count_body(count: DataFrame) -> DataFrame:
    return count.select(F.col("page_count").cast("string").alias("body"))


def page_body(detail: DataFrame) -> DataFrame:
    """The page object, or ``{"detail": "Page not found"}`` when there is no row."""
    obj = json_text(
        F.struct(
            "page_id",
            "domain",
            "is_bot",
            timestamp_text(F.col("created_at")).alias("timestamp"),
            "title",
            "user_id",
            "user_name",
        )
    )
    found = detail.agg(F.first(obj, ignorenulls=True).alias("obj"))
    return found.select(F.coalesce("obj", F.to_json(F.struct(F.lit("Page not found").alias("detail")))).alias("body"))


def active_users_body(users: DataFrame) -> DataFrame:
    entry = F.struct(F.col("user_id").alias("k"), F.struct("user_id", "user_name", "page_count").alias("v"))
    listed = F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["v"])
    return users.agg(json_text(listed).alias("body"))


def category_b_bodies(
    domains: DataFrame, user_pages: DataFrame, count: DataFrame, detail: DataFrame, users: DataFrame
) -> DataFrame:
    """The five lookup endpoint bodies as ``(endpoint, body)``."""
    parts = [
        ("/category-b/domains", domains_body(domains)),
        ("/category-b/pages-by-user", pages_by_user_body(user_pages)),
        ("/category-b/domain-count", count_body(count)),
        ("/category-b/page", page_body(detail)),
        ("/category-b/active-users", active_users_body(users)),
    ]
    out = None
    for endpoint, body in parts:
        row = body.select(F.lit(endpoint).alias("endpoint"), "body")
        out = row if out is None else out.unionByName(row)
    return out

"""Lookup jobs: the service's ad-hoc questions, their bodies, and batch answers to logged requests."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.functions.time import utc_instant
from pagepulse.operators import lookups, requests, resolve, responses
from pagepulse.plans.common import (
    ACTIVE_END,
    ACTIVE_START,
    DOMAIN,
    PAGE_ID,
    USER_ID,
    page_log,
    resolved_pages,
    table,
)
from pagepulse.plans.compaction import write_lookup_table
from pagepulse.schemas import PAGE_CREATES_SCHEMA
from pagepulse.session import use_utc, work_dir
from pagepulse.sources.storage import read_stored
from pagepulse.sources.tables import read_page_creates, table_path


def list_domains(spark: SparkSession, folder: str) -> DataFrame:
    """All sites with stored page creations, sorted by code point."""
    return lookups.list_domains(page_log(spark, folder))


def pages_by_user(spark: SparkSession, folder: str, user_id: int = USER_ID) -> DataFrame:
    """All pages created by one user id on any site, in time order."""
    return lookups.pages_by_user(page_log(spark, folder), user_id)


def pages_by_user_clustered(spark: SparkSession, folder: str, user_id: int = USER_ID, out_path: str | None = None) -> DataFrame:
    """Write the lookup table, clustered by user, and answer from it; only the files with the user are read."""
    out = out_path or work_dir(spark, "lookup-table")
    write_lookup_table(resolved_pages(spark, folder), out)
    return lookups.pages_by_user(read_stored(spark, out, PAGE_CREATES_SCHEMA), user_id, resolved=True)


def domain_page_count(spark: SparkSession, folder: str, domain: str = DOMAIN) -> DataFrame:
    """Stored page creations of one site, matched exactly."""
    return lookups.domain_page_count(page_log(spark, folder), domain)


def domain_page_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored page creations of every site."""
    return lookups.domain_page_counts(page_log(spark, folder))


def page_detail(spark: SparkSession, folder: str, page_id: int = PAGE_ID) -> DataFrame:
    """The earliest stored row of one page id."""
    return lookups.page_detail(page_log(spark, folder), page_id)


def active_users(spark: SparkSession, folder: str, start: str = ACTIVE_START, end: str = ACTIVE_END) -> DataFrame:
    """Pages per user id in a closed time range, with the first name seen."""
    use_utc(spark)
    after_end = utc_instant(end) + timedelta(microseconds=1)  # the range includes its end
    log = read_page_creates(spark, table_path(folder, "page_creates"), start, after_end)
    return lookups.active_users(log, start, end)


def renamed_users(spark: SparkSession, folder: str) -> DataFrame:
    """User ids seen under more than one name."""
    return lookups.renamed_users(page_log(spark, folder))


def key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Store keys written by more than one distinct event."""
    return resolve.key_collisions(page_log(spark, folder))


def category_b_json_bodies(
    spark: SparkSession,
    folder: str,
    user_id: int = USER_ID,
    domain: str = DOMAIN,
    page_id: int = PAGE_ID,
    start: str = ACTIVE_START,
    end: str = ACTIVE_END,
) -> DataFrame:
    """The five lookup endpoint bodies as JSON text."""
    log = page_log(spark, folder)
    return responses.category_b_bodies(
        lookups.list_domains(log),
        lookups.pages_by_user(log, user_id),
        lookups.domain_page_count(log, domain),
        lookups.page_detail(log, page_id),
        lookups.active_users(log, start, end),
    )


def answer_domain_count_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged domain-count request answered in one job."""
    return requests.answer_domain_counts(table(spark, folder, "api_requests"), resolved_pages(spark, folder, ["domain"]))


def _requests_and_pages(spark: SparkSession, folder: str):
    return table(spark, folder, "api_requests"), page_log(spark, folder)


def answer_page_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged page request answered in one job; only the requested page ids are resolved."""
    reqs, log = _requests_and_pages(spark, folder)
    resolved = resolve.latest_for_keys(log, requests.requested_pages(reqs), columns=list(lookups.PAGE_DETAIL_COLUMNS))
    return requests.answer_pages(reqs, resolved)


def answer_hourly_stats_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged hourly-stats request answered in one job; only the requested hours are resolved."""
    reqs, log = _requests_and_pages(spark, folder)
    hours = requests.requested_hours(reqs, requests.HOURLY_STATS)
    return requests.answer_hourly_stats(reqs, resolve.latest_for_keys(log, hours, columns=["domain"]))


def answer_bot_stats_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged bot-stats request answered in one job; only the requested hours are resolved."""
    reqs, log = _requests_and_pages(spark, folder)
    hours = requests.requested_hours(reqs, requests.BOT_STATS)
    return requests.answer_bot_stats(reqs, resolve.latest_for_keys(log, hours, columns=["domain", "is_bot"]))


def answer_top_users_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged top-users request answered in one job; only the requested hours are resolved."""
    reqs, log = _requests_and_pages(spark, folder)
    hours = requests.requested_hours(reqs, requests.TOP_USERS)
    return requests.answer_top_users(
        reqs, resolve.latest_for_keys(log, hours, columns=["user_id", "user_name", "title"])
    )


def answer_pages_by_user_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The pages of every user id that a logged pages-by-user request names, each user once."""
    return requests.answer_pages_by_user(
        table(spark, folder, "api_requests"), resolved_pages(spark, folder, ["user_id", "title", "domain"])
    )


def answer_active_users_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The active users of every time range that a logged active-users request asks for, each range once."""
    return requests.answer_active_users(
        table(spark, folder, "api_requests"), resolved_pages(spark, folder, ["user_id", "user_name"])
    )

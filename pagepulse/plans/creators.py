"""Jobs on who creates pages, how busy sites are, what titles say, and how late creations arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagepulse.operators import activity, arrival, creators, titles
from pagepulse.operators.rolling import window_starts
from pagepulse.plans.common import FIRST_WINDOW_START, LAST_WINDOW_START, SPAN_DAYS, SPAN_END, page_log, resolved_pages


def creator_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's runs of page creations without a pause of more than an hour."""
    return creators.creator_bursts(resolved_pages(spark, folder, ["user_id"]))


def creator_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per day of first creation, how many of that day's new creators return on each later day."""
    return creators.creator_retention(resolved_pages(spark, folder, ["user_id", "is_bot"]))


def site_creator_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """For every pair of sites, how many people create pages on both."""
    return creators.site_creator_overlap(resolved_pages(spark, folder, ["user_name", "domain", "is_bot"]))


def hour_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """How complete each hour was at each report run that counts it."""
    return arrival.hour_completeness(page_log(spark, folder))


def creator_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Which accounts belong to the same person, across sites and renames."""
    return creators.creator_identities(page_log(spark, folder))


def site_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Sites grouped into communities by the people who create pages on several of them."""
    return creators.site_communities(resolved_pages(spark, folder, ["user_name", "domain", "is_bot"]))


def site_active_creators(spark: SparkSession, folder: str, first: str = FIRST_WINDOW_START, end: str = SPAN_END) -> DataFrame:
    """Distinct creators per site over six hours, a day and a week, for every hour."""
    return activity.site_active_creators(resolved_pages(spark, folder, ["user_id", "domain"]), first, end)


def unusual_hours(spark: SparkSession, folder: str, first_day: str = FIRST_WINDOW_START, days: int = SPAN_DAYS) -> DataFrame:
    """Hours in which a site had far more or far fewer page creations than usual."""
    return activity.unusual_hours(resolved_pages(spark, folder, ["domain"]), first_day, days)


def top_title_phrases(
    spark: SparkSession, folder: str, first_start: str = FIRST_WINDOW_START, last_start: str = LAST_WINDOW_START
) -> DataFrame:
    """The twenty most frequent two-word phrases in the titles of each report window."""
    return titles.top_title_phrases(resolved_pages(spark, folder, ["title"]), window_starts(spark, first_start, last_start))


def arrival_delays(
    spark: SparkSession, folder: str, first_start: str = FIRST_WINDOW_START, last_start: str = LAST_WINDOW_START
) -> DataFrame:
    """How long page creations took to arrive, per site and report window."""
    return arrival.arrival_delays(page_log(spark, folder), window_starts(spark, first_start, last_start))

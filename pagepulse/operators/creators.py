"""Who creates pages, and when: bursts of activity, returning creators, sites that share creators.

All functions take resolved rows (one per store key). Rows are reduced to one
per user and hour, or one per user and day, before anything is ordered, so a
user with a third of all rows is a few thousand small rows to the task that
orders them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagepulse.operators.graphs import linked_groups
from pagepulse.sources.storage import kept_until_exit

BURST_GAP = "INTERVAL 1 HOUR"


def creator_bursts(resolved: DataFrame) -> DataFrame:
    """Runs of one user's creations without a pause of more than an hour: ``(user_id, burst_start, burst_end, page_count)``.

    Creations within one clock hour are always less than an hour apart, so an
    hour's rows belong to one burst and only whole hours need joining up.
    """
    hours = resolved.groupBy("user_id", F.date_trunc("hour", "created_at").alias("hour")).agg(
        F.min("created_at").alias("first"), F.max("created_at").alias("last"), F.count(F.lit(1)).alias("n")
    )
    in_order = Window.partitionBy("user_id").orderBy("hour")
    previous = F.lag("last").over(in_order)
    starts = F.when(previous.isNull() | (F.col("first") > previous + F.expr(BURST_GAP)), 1).otherwise(0)
    numbered = hours.withColumn("starts", starts).withColumn("burst", F.sum("starts").over(in_order))
    return numbered.groupBy("user_id", "burst").agg(
        F.min("first").alias("burst_start"), F.max("last").alias("burst_end"), F.sum("n").alias("page_count")
    ).drop("burst")


def creator_retention(resolved: DataFrame) -> DataFrame:
    """Per day of first creation, how many of its creators are active on each later day.

    Columns ``cohort_date, day_number, active_users, cohort_size``. User id 0
    (anonymous) and users with any row marked as a bot's are left out.
    """
    days = resolved.where(F.col("user_id") != 0).groupBy("user_id", F.to_date("created_at").alias("day")).agg(
        F.max(F.coalesce("is_bot", F.lit(False))).alias("is_bot")
    )
    user = Window.partitionBy("user_id")
    people = days.select(
        "day", F.min("day").over(user).alias("cohort_date"), F.max("is_bot").over(user).alias("is_bot")
    ).where(~F.col("is_bot"))
    active = people.groupBy("cohort_date", F.date_diff("day", "cohort_date").alias("day_number")).agg(
        F.count(F.lit(1)).alias("active_users")
    )
    # Every creator is active on day 0, and no later day has more of them.
    size = F.max("active_users").over(Window.partitionBy("cohort_date"))
    return active.withColumn("cohort_size", size)


def site_creator_overlap(resolved: DataFrame) -> DataFrame:
    """Pairs of sites with common creators: ``(domain_a, domain_b, shared_creators, either_creators, overlap)``.

    A creator is a user name; names with any row marked as a bot's are left
    out. Creators with the same set of sites are counted together, and each
    distinct set is turned into pairs once.
    """
    return _overlaps(_site_sets(resolved))


def _site_sets(resolved: DataFrame) -> DataFrame:
    """How many people belong to each distinct set of ``sites``."""
    named = resolved.where(F.col("user_name") != "")
    people = named.groupBy("user_name").agg(
        F.max(F.coalesce("is_bot", F.lit(False))).alias("is_bot"), F.array_sort(F.collect_set("domain")).alias("sites")
    )
    return people.where(~F.col("is_bot")).groupBy("sites").agg(F.count(F.lit(1)).alias("people"))


def _overlaps(site_sets: DataFrame) -> DataFrame:
    per_site = site_sets.select(F.explode("sites").alias("domain"), "people").groupBy("domain").agg(
        F.sum("people").alias("creators")
    )
    firsts = site_sets.select("sites", "people", F.posexplode("sites").alias("at", "domain_a"))
    pairs = firsts.select("domain_a", F.explode(F.expr("slice(sites, at + 2, size(sites))")).alias("domain_b"), "people")
    shared = pairs.groupBy("domain_a", "domain_b").agg(F.sum("people").alias("shared_creators"))
    both = shared.join(
        per_site.select(F.col("domain").alias("domain_a"), F.col("creators").alias("creators_a")), "domain_a"
    ).join(per_site.select(F.col("domain").alias("domain_b"), F.col("creators").alias("creators_b")), "domain_b")
    either = F.col("creators_a") + F.col("creators_b") - F.col("shared_creators")
    return both.select(
        "domain_a",
        "domain_b",
        "shared_creators",
        either.alias("either_creators"),
        (F.col("shared_creators") / either).alias("overlap"),
    )


def site_communities(resolved: DataFrame) -> DataFrame:
    """Sites grouped by the people they share: ``(domain, closest_domain, community, site_count)``.

    Each site is linked to the one with which it has the greatest overlap (among
    equals the most shared creators, then the first by name). Linked sites form
    a community, named after its first site.
    """
    site_sets = kept_until_exit(_site_sets(resolved), "site-sets")
    pairs = _overlaps(site_sets)
    entry = lambda domain, other: pairs.select(F.col(domain).alias("domain"), F.col(other).alias("other"), "overlap", "shared_creators")
    both = entry("domain_a", "domain_b").unionByName(entry("domain_b", "domain_a"))
    nearest = F.min(F.struct(-F.col("overlap"), -F.col("shared_creators"), "other"))["other"]
    closest = kept_until_exit(both.groupBy("domain").agg(nearest.alias("closest_domain")), "closest-sites")
    sites = site_sets.select(F.explode("sites").alias("domain")).distinct()
    placed = sites.join(closest, "domain", "left").join(linked_groups(closest), F.col("domain") == F.col("node"), "left")
    placed = placed.select("domain", "closest_domain", F.coalesce("first", "domain").alias("community"))
    sizes = placed.groupBy("community").agg(F.count(F.lit(1)).alias("site_count"))
    return placed.join(sizes, "community").select("domain", "closest_domain", "community", "site_count")


def creator_identities(log: DataFrame) -> DataFrame:
    """Accounts of one person across sites and renames: ``(domain, user_id, person, account_count)``.

    An account is a user id on a site. Accounts that ever bore the same name are
    one person's, through chains of any length; ``person`` is the first of the
    person's names. Takes the append log, since superseded rows name people too.
    """
    named = log.where((F.col("user_name") != "") & F.col("domain").isNotNull())
    accounts = named.groupBy("domain", "user_id").agg(F.min("user_name").alias("name"), F.max("user_name").alias("last"))
    accounts = kept_until_exit(accounts, "accounts")
    renamed = accounts.where("name <> last").select("domain", "user_id", "name")
    # Only accounts with several names link names, and each links its names to the first of them.
    links = named.join(renamed, ["domain", "user_id"]).where("user_name <> name").select("name", "user_name").distinct()
    people = linked_groups(links)
    found = accounts.join(people, F.col("name") == F.col("node"), "left").select("domain", "user_id", F.coalesce("first", "name").alias("person"))
    sizes = found.groupBy("person").agg(F.count(F.lit(1)).alias("account_count"))
    return found.join(sizes, "person").select("domain", "user_id", "person", "account_count")

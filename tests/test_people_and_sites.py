"""Identities, communities, activity and title phrases against plain Python on random rows."""

from __future__ import annotations

import random
import unicodedata
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from pagepulse.functions.time import utc_instant
from pagepulse.operators import activity, creators, rolling, titles
from pagepulse.operators.graphs import linked_groups
from pagepulse.operators.rolling import window_starts
from tests.random_log import START


def reach(links) -> dict:
    """The first node that each one reaches, by walking from node to node."""
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    first = {}
    for start in sorted(near):
        waiting = [start]
        while waiting:
            node = waiting.pop()
            if node not in first:
                first[node] = start
                waiting += near[node]
    return first


@pytest.mark.parametrize("links", [[], [(i, i + 1) for i in range(70)], [(random.Random(1).randrange(90), i) for i in range(60)]])
def test_groups_of_links(spark, links):
    links = [(f"n{a:03}", f"n{b:03}") for a, b in links]
    found = linked_groups(spark.createDataFrame(links, "a string, b string"))
    assert dict(map(tuple, found.collect())) == reach(links)


def test_identities_follow_chains_of_names(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["a", "b", "c", None]), rng.randrange(40), rng.choice([None, "", *(f"name{i:02}" for i in range(60))])) for _ in range(140)]
    found = creators.creator_identities(spark.createDataFrame(rows + rows[:9], "domain string, user_id long, user_name string"))
    used = [r for r in rows if r[0] and r[2]]
    first = reach([((1, domain, user), (0, name, 0)) for domain, user, name in used])
    people = {x[1:]: person[1] for x, person in first.items() if x[0]}
    accounts = Counter(people.values())
    assert max(accounts.values()) > 3
    assert sorted(map(tuple, found.collect())) == sorted((*x, person, accounts[person]) for x, person in people.items())


def test_communities_link_each_site_to_its_closest(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["", None, *(f"p{i}" for i in range(25))]), rng.choice([None, *"abcdefghijklm"]), rng.random() < 0.02) for _ in range(70)]
    rows += [("alone", "z", False), ("robot", "y", True)]
    found = {r.domain: tuple(r)[1:] for r in creators.site_communities(spark.createDataFrame(rows, "user_name string, domain string, is_bot boolean")).collect()}
    bots = {name for name, _, bot in rows if bot}
    members = defaultdict(set)
    for name, site, _ in rows:
        if name and site and name not in bots:
            members[site].add(name)
    closest = {}
    for site, people in members.items():
        others = [(-len(people & them) / len(people | them), -len(people & them), x) for x, them in members.items() if x != site and people & them]
        closest[site] = min(others)[2] if others else None
    first = reach([(site, other or site) for site, other in closest.items()])
    sizes = Counter(first.values())
    assert found == {site: (closest[site], first[site], sizes[first[site]]) for site in members}


def test_each_person_counts_once_in_a_window(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["a", "b", None]), rng.randrange(6), START + timedelta(hours=rng.randrange(-3, 33))) for _ in range(90)]
    end = START + timedelta(hours=30)
    found = activity.site_active_creators(spark.createDataFrame(rows, "domain string, user_id long, event_hour timestamp"), START, end, (1, 6, 30))
    expected = set()
    for width in (1, 6, 30):
        for i in range(30 - width + 1):
            start, stop = START + timedelta(hours=i), START + timedelta(hours=i + width)
            for site in "ab":
                people = {user for domain, user, hour in rows if domain == site and start <= hour < stop}
                if people:
                    expected.add((width, start, stop, site, len(people)))
    assert {(r[0], utc_instant(r[1]), utc_instant(r[2]), r[3], r[4]) for r in found.collect()} == expected


def test_phrases_ignore_case_and_unicode_form(spark):
    texts = ["File:Red_river__stone", "red_RIVER", "Café_river", "talk:CAFÉ_River_x:y_z", "a:", "one", "", "_", "x_x_x", "ΟΔΟΣ_Σ", None, "File:a:b_c"]
    rows = [(START + timedelta(hours=i % 8), text) for i, text in enumerate(texts * 5)]
    found = titles.top_title_phrases(spark.createDataFrame(rows, "event_hour timestamp, title string"), window_starts(spark, START, START + timedelta(hours=3)), k=3)
    expected = set()
    for i in range(4):
        start, stop, counts = START + timedelta(hours=i), START + timedelta(hours=i + 6), Counter()
        for hour, text in rows:
            if text is not None and start <= hour < stop:
                words = [w for w in unicodedata.normalize("NFC", text.lower()).partition(":")[2 if ":" in text else 0].split("_") if w]
                counts.update({f"{a} {b}" for a, b in zip(words, words[1:])})
        ranked = sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:3]
        expected |= {(start, stop, rank, phrase, n) for rank, (phrase, n) in enumerate(ranked, 1)}
    assert {(utc_instant(r[0]), utc_instant(r[1]), *r[2:]) for r in found.collect()} == expected


def test_window_totals_add_up_where_a_group_lies(spark):
    hours = [(0, 1, None, 5), (3, 1, None, 2), (7, 1, None, 1), (0, 1, "A", 4), (1, 2, "B", 9)]
    rows = [(START + timedelta(hours=h), user, name, n) for h, user, name, n in hours]
    counts = spark.createDataFrame(rows, "event_hour timestamp, user_id long, user_name string, n long")
    found = rolling.leading_totals(counts, ["user_id", "user_name"], window_starts(spark, START, START + timedelta(hours=2)), k=1)
    first, second, third = (START + timedelta(hours=h) for h in range(3))
    totals = {(utc_instant(r.time_start), r.user_id, r.user_name, r.page_count) for r in found.collect()}
    assert totals == {(first, 2, "B", 9), (second, 2, "B", 9), (third, 1, None, 3)}


def test_phrase_counts_are_not_shuffled_once_per_window(spark):
    rows = spark.createDataFrame([(START, "a_b_c")], "event_hour timestamp, title string")
    found = titles.top_title_phrases(rows, window_starts(spark, START, START), k=1)
    plan = found._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "hashpartitioning(" in line and "phrase#" in line]
    assert dealt and all("hashpartitioning(phrase#" in line for line in dealt)

"""The edge-case feed through parsing, key resolution, reports and lookups."""

from __future__ import annotations

from datetime import datetime

import pytest

from pagepulse.operators import reports
from pagepulse.operators.resolve import latest_by_key


def at(hh_mm_ss: str) -> datetime:
    return datetime.fromisoformat(f"2025-01-02 {hh_mm_ss}")


def test_batch_active_users_are_not_shuffled(spark, sf001):
    """The answers are ranges times users, so only the rows that they come from are shuffled."""
    from pagepulse.plans.lookups import answer_active_users_requests

    plan = answer_active_users_requests(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan.split("Exchange")[0]

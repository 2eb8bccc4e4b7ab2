"""Time arithmetic and the parsing expressions."""

from __future__ import annotations

from datetime import datetime, timezone
from pagepulse.functions.time import hours_between, report_window, utc_instant

UTC = timezone.utc


def test_report_window_edges():
    assert report_window("2026-03-09 18:30:00") == (datetime(2026, 3, 9, 11, tzinfo=UTC), datetime(2026, 3, 9, 17, tzinfo=UTC))
    assert report_window("2026-03-09 18:00:00") == report_window("2026-03-09 18:59:59.999999")
    assert report_window("2026-03-09T20:30:00+02:00") == report_window("2026-03-09 18:30:00")
    assert report_window("2026-03-10 02:10:00") == (datetime(2026, 3, 9, 19, tzinfo=UTC), datetime(2026, 3, 10, 1, tzinfo=UTC))
    assert report_window("2026-03-09 18:30:00", hours=2, lag_hours=0) == (
        datetime(2026, 3, 9, 16, tzinfo=UTC),
        datetime(2026, 3, 9, 18, tzinfo=UTC),
    )


def test_instants_and_hours():
    assert utc_instant("2026-03-09 18:30:00Z") == datetime(2026, 3, 9, 18, 30, tzinfo=UTC)
    assert utc_instant(datetime(2026, 3, 9, 18, 30)) == datetime(2026, 3, 9, 18, 30, tzinfo=UTC)
    assert len(hours_between("2026-03-09 11:00:00", "2026-03-09 17:00:00")) == 6
    assert hours_between("2026-03-09 17:00:00", "2026-03-09 11:00:00") == []

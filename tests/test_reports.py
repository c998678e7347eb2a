"""Test report edge cases against hand-computed expected results."""

from datetime import date

import pytest

from eventkeep.operators import activity, forensics, history
from eventkeep.operators.audit import diff_snapshots
from eventkeep.queries.activity import ordered_daily_totals
from eventkeep.schemas import APP_USERS, USER_EVENTS, USER_UPDATES, USERS_AUDIT
from tests.support import at, collect_rows

DAY = {day: at(f"2024-01-{day:02}") for day in range(1, 10)}


@pytest.fixture
def frame(spark):
    return lambda dataset, rows: spark.createDataFrame(rows, dataset.schema)


def test_daily_totals_are_sorted_by_date_and_event_type(
    spark, sample_dir, many_partitions
):
    keys = [
        (row.event_date, row.event_type)
        for row in ordered_daily_totals(spark, sample_dir).collect()
    ]
    assert len(keys) > 100 and keys == sorted(keys)


def test_funnel_requires_strictly_ordered_stages_within_168_hours(frame):
    journeys = {
        1: [("registration", 1), ("login", 2), ("purchase", 8)],
        2: [("registration", 1), ("login", 1), ("purchase", 2)],
        3: [
            ("registration", 1),
            ("purchase", 2),
            ("login", 3),
            ("purchase", 3),
            ("purchase", 9),
        ],
        4: [("registration", 2), ("registration", 5), ("Login", 3)],
        5: [("login", 2), ("purchase", 3)],
    }
    rows = [
        (user, event_type, 0, DAY[day], None)
        for user in journeys
        for event_type, day in journeys[user]
    ]
    assert collect_rows(
        activity.compute_registration_funnel(frame(USER_EVENTS, rows * 2))
    ) == [
        (date(2024, 1, 1), 3, 2, 1),
        (date(2024, 1, 2), 1, 0, 0),
    ]


def test_event_is_late_if_inserted_after_3am_next_day(frame):
    on_time = at("2024-01-02 03:00:00")
    late = at("2024-01-02 03:00:01")
    arrivals = [(1, 5, on_time), (1, 5, late), (2, 7, late), (3, 1, on_time)]
    rows = [
        (user, "buy", points, DAY[1], inserted_at)
        for user, points, inserted_at in arrivals
    ]
    impact = activity.compute_late_event_impact(frame(USER_EVENTS, rows))
    assert collect_rows(impact) == [(date(2024, 1, 1), "buy", 4, 2, 12, 1, 1)]


def test_metrics_use_role_as_of_event_time(frame):
    users = frame(APP_USERS, [(1, "", "", "now", None), (2, "", "", "steady", None)])
    audit_log = frame(
        USERS_AUDIT,
        [
            (1, 1, DAY[2], "", "role", "guest", None),
            (2, 1, DAY[3], "", "role", None, "logged"),
        ],
    )
    updates = frame(
        USER_UPDATES, [(1, DAY[3], "", 1, 1, ("", "", "logged"), ("", "", "admin"))]
    )
    visits = [(1, 1), (2, 1), (1, 2), (9, 2), (1, 3), (1, 3)]
    events = frame(
        USER_EVENTS, [(user, "view", 10, DAY[day], DAY[day]) for user, day in visits]
    )
    assert collect_rows(
        history.metrics_by_role(
            events, history.build_role_timeline(users, audit_log, updates)
        )
    ) == [
        (date(2024, 1, 1), "guest", 1, 1, 10),
        (date(2024, 1, 1), "steady", 1, 1, 10),
        (date(2024, 1, 2), None, 2, 2, 20),
        (date(2024, 1, 3), "admin", 1, 2, 20),
    ]


def test_user_versions_prefer_logged_then_old_then_current_values(frame):
    users = frame(APP_USERS, [(1, "now", "now@example.com", "admin", None)])
    changes = [
        (2, 1, DAY[1], "", "name", "b", None),
        (1, 1, DAY[1], "", "name", "a", "b"),
        (3, 1, DAY[2], "", "email", "old@example.com", "new@example.com"),
        (4, 1, DAY[3], "", "Role", "x", "y"),
        (5, 2, DAY[1], "", "role", "x", "y"),
    ]
    assert collect_rows(
        history.build_user_versions(users, frame(USERS_AUDIT, changes))
    ) == [
        (1, DAY[1], DAY[2], None, "old@example.com", "admin"),
        (1, DAY[2], None, None, "new@example.com", "admin"),
        (2, DAY[1], None, None, None, "y"),
    ]


def test_chain_check_reports_gaps_drift_and_missing_users(frame):
    users = frame(APP_USERS, [(1, "c ", None, "", None)])
    changes = [
        (1, 1, DAY[1], "", "name", "a", "b"),
        (2, 1, DAY[2], "", "name", "B", "c"),
        (3, 1, DAY[2], "", "email", "x", None),
        (4, 2, DAY[1], "", "role", "x", "y"),
    ]
    assert collect_rows(
        forensics.find_broken_chains(users, frame(USERS_AUDIT, changes))
    ) == [
        (1, 1, "name", "gap", "b", "B", 2),
        (2, 1, "name", "drift", "c", "c ", None),
        (4, 2, "role", "no_user", "y", None, None),
    ]


def test_snapshot_diff_reports_updated_fields_and_added_or_removed_users(frame):
    old_snapshot = frame(
        APP_USERS, [(1, "a", None, "", DAY[1]), (2, "gone", None, "", None)]
    )
    new_snapshot = frame(
        APP_USERS, [(1, "a", "", "", DAY[2]), (3, None, "e", "", None)]
    )
    assert collect_rows(
        diff_snapshots(old_snapshot, new_snapshot, ["name", "email"])
    ) == [
        (1, "email", "updated", None, ""),
        (2, "email", "removed", None, None),
        (2, "name", "removed", "gone", None),
        (3, "email", "added", None, "e"),
        (3, "name", "added", None, None),
    ]

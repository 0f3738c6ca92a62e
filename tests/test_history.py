"""Check SCD history, as-of joins, audits and incremental merges against pure-Python reference implementations."""

import random
from datetime import timedelta
from itertools import groupby

import pytest

from lakewright.functions.times import DAY, MICROSECOND
from lakewright.operators.history import (
    ChangeRules,
    audit_history,
    build_history,
    filter_changed_records,
    count_versions,
    get_key_history,
    select_validity_intervals,
)
from lakewright.operators.timelines import as_of_join
from lakewright.storage.merges import ChangeTarget
from lakewright.storage.tables import SnapshotTable
from tests.support import assert_rows, make_df, collect_rows, utc, values

CHANGE_SCHEMA = (
    "id string, state string, sequence int, eff_from timestamp, is_deleted boolean"
)
CHANGE_RULES = ChangeRules(keys=["id"], tracked=["state"], tiebreak=["sequence"])
START = utc("2025-05-31T22:00")
OPEN_END = utc("9999-12-31T23:59:59")


def timestamp_at_minute(minute: int):
    return START + timedelta(minutes=minute)


def generate_random_changes(seed: int, count: int, minutes: int) -> list[tuple]:
    """Generate changes with many ties, no-ops, nulls and deletes. About a third share one hot key."""
    rng = random.Random(seed)
    return [
        (
            "hot" if rng.random() < 1 / 3 else f"key{rng.randrange(count // 8)}",
            rng.choice(["A", "A", "A", "B", "", None]),
            sequence,
            timestamp_at_minute(rng.choice([rng.randrange(minutes), 120, 125])),
            rng.random() < 0.15,
        )
        for sequence in range(count)
    ]


def replay_changes(
    changes: list[tuple], period: timedelta = MICROSECOND
) -> list[tuple]:
    """Build the expected SCD2 history by sequentially applying the last change per key and period."""
    sorted_changes = sorted(
        changes, key=lambda change: (change[0], change[3], change[2])
    )
    versions, open_versions = [], {}
    for _, period_changes in groupby(
        sorted_changes,
        lambda change: (change[0], (change[3] - utc("1970-01-01")) // period),
    ):
        key, state, sequence, eff_from, is_deleted = list(period_changes)[-1]
        current = open_versions.get(key)
        if current and not is_deleted and current[1] == state:
            continue
        if current:
            open_versions.pop(key)[4:] = [eff_from, False]
        if not is_deleted:
            open_versions[key] = [key, state, sequence, eff_from, None, True]
            versions.append(open_versions[key])
    return [tuple(version) for version in versions]


def select_history_intervals(history_df):
    return select_validity_intervals(history_df, "id", "state", "sequence")


@pytest.mark.parametrize("minutes", [30, 600, 20_000])
def test_build_history_matches_sequential_replay(minutes):
    changes = generate_random_changes(minutes, 1500, minutes)
    assert_rows(
        select_history_intervals(
            build_history(
                make_df(CHANGE_SCHEMA, *changes, *changes[:200]), CHANGE_RULES
            )
        ),
        replay_changes(changes),
    )


@pytest.mark.parametrize(
    ("merge_type", "period"),
    [("SCD2", MICROSECOND), ("SCD1", MICROSECOND), ("SCD2", DAY)],
)
def test_merging_out_of_order_batches_matches_sequential_replay(
    lake, merge_type, period
):
    changes = generate_random_changes(3, 1200, 300 if period == MICROSECOND else 9000)
    target = ChangeTarget(
        lake, "target", ChangeRules(["id"], ["state"], ["sequence"], period), merge_type
    )
    sorted_changes = sorted(changes, key=lambda change: change[3])
    late = sorted_changes[::3]
    on_time = [change for index, change in enumerate(sorted_changes) if index % 3]
    for batch in (
        on_time[:400],
        on_time[400:],
        late[200:],
        late[:200] + on_time[100:150],
    ):
        target.merge(make_df(CHANGE_SCHEMA, *batch))
    expected = [
        version
        for version in replay_changes(changes, period)
        if merge_type == "SCD2" or version[5]
    ]
    assert_rows(select_history_intervals(target.read()), expected)


def test_merge_timestamps_only_changed_rows_and_is_idempotent(lake):
    target = ChangeTarget(lake, "target", CHANGE_RULES)
    target.merge(
        make_df(
            CHANGE_SCHEMA,
            ("a", "A", 1, timestamp_at_minute(0), False),
            ("b", "A", 2, timestamp_at_minute(0), False),
        )
    )
    [created_at] = set(values(target.read(), "inserted_at"))
    second_batch_df = make_df(
        CHANGE_SCHEMA,
        ("a", "B", 3, timestamp_at_minute(1), False),
        ("b", "A", 4, timestamp_at_minute(1), False),
        ("c", None, 5, timestamp_at_minute(1), True),
    )
    target.merge(second_batch_df)
    stored_rows = collect_rows(
        target.read().orderBy("sequence"), "id", "eff_to", "inserted_at", "updated_at"
    )
    assert [
        (key, eff_to, inserted_at == created_at, updated_at == created_at)
        for key, eff_to, inserted_at, updated_at in stored_rows
    ] == [
        ("a", timestamp_at_minute(1), True, False),
        ("b", OPEN_END, True, True),
        ("a", OPEN_END, False, False),
    ]
    files = target.table.files()
    target.merge(second_batch_df)
    target.merge(make_df(CHANGE_SCHEMA))
    assert target.table.files() == files
    assert count_versions(target.read()) == {"total": 3, "current": 2, "expired": 1}
    assert values(get_key_history(target.read(), {"id": "a"}), "state") == ["A", "B"]


@pytest.mark.parametrize("merge_type", ["SCD1", "SCD2"])
def test_merge_can_be_retried_after_failure_before_commit(
    lake, monkeypatch, merge_type
):
    target = ChangeTarget(lake, "target", CHANGE_RULES, merge_type)
    first_batch = [
        ("a", "A", 1, timestamp_at_minute(0), False),
        ("a", "A", 3, timestamp_at_minute(2), False),
    ]
    second_batch = [("a", "B", 2, timestamp_at_minute(1), False)]
    target.merge(make_df(CHANGE_SCHEMA, *first_batch), "first")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(SnapshotTable, "replace_partitions", lambda *_: 1 / 0)
        target.merge(make_df(CHANGE_SCHEMA, *second_batch), "second")
    assert_rows(select_history_intervals(target.read()), replay_changes(first_batch))
    target.merge(make_df(CHANGE_SCHEMA, *second_batch), "second")
    assert_rows(
        select_history_intervals(target.read()),
        replay_changes(first_batch + second_batch)[0 if merge_type == "SCD2" else -1 :],
    )


def test_rejects_unknown_merge_type(lake):
    with pytest.raises(ValueError, match="SCD3"):
        ChangeTarget(lake, "target", CHANGE_RULES, "SCD3")


def test_filter_changed_records_compares_only_current_versions():
    existing_changes = [
        ("a", "A", 1, timestamp_at_minute(0), False),
        ("a", "B", 2, timestamp_at_minute(1), False),
        ("b", None, 3, timestamp_at_minute(0), False),
    ]
    incoming_df = make_df(
        "id string, state string",
        ("a", "A"),
        ("a", "B"),
        ("b", None),
        ("b", ""),
        ("c", None),
    )
    changed_df = filter_changed_records(
        incoming_df,
        build_history(make_df(CHANGE_SCHEMA, *existing_changes), CHANGE_RULES),
        CHANGE_RULES,
    )
    assert_rows(changed_df, [("a", "A"), ("b", ""), ("c", None)])


def test_as_of_join_finds_version_valid_at_event_time():
    rng = random.Random(4)
    changes = generate_random_changes(4, 600, 900)
    versions = replay_changes(changes)
    facts = [
        (fact_id, rng.choice(changes)[0], timestamp_at_minute(rng.randrange(-10, 1000)))
        for fact_id in range(1500)
    ]
    facts += [
        (-1, None, timestamp_at_minute(5)),
        (-2, "hot", None),
        (-3, "unknown", timestamp_at_minute(5)),
    ]

    def get_sequence_as_of(key, event_ts):
        return next(
            (
                v[2]
                for v in versions
                if event_ts and v[0] == key and v[3] <= event_ts < (v[4] or OPEN_END)
            ),
            None,
        )

    history_df = build_history(make_df(CHANGE_SCHEMA, *changes), CHANGE_RULES)
    joined_df = as_of_join(
        make_df("number int, id string, at timestamp", *facts), history_df, ["id"], "at"
    )
    assert_rows(
        joined_df.select("number", "version.sequence"),
        [
            (fact_id, get_sequence_as_of(key, event_ts))
            for fact_id, key, event_ts in facts
        ],
    )


def test_audit_matches_pairwise_comparison():
    rng, versions = random.Random(5), []
    for _ in range(900):
        start = rng.randrange(400)
        end = (
            rng.choice([None, OPEN_END])
            if rng.random() < 0.05
            else timestamp_at_minute(start + rng.randrange(25))
        )
        versions.append(
            (
                f"key{rng.randrange(12) if rng.random() < 0.5 else rng.randrange(200)}",
                timestamp_at_minute(start),
                end,
                rng.random() < 0.1,
            )
        )

    expected = []
    for key in {version[0] for version in versions}:
        key_versions = [
            (start, end or OPEN_END, is_current)
            for version_key, start, end, is_current in versions
            if version_key == key
        ]
        overlap_count = sum(
            sum(max(a[0], b[0]) < min(a[1], b[1]) for b in key_versions) > 1
            for a in key_versions
        )
        current_count = sum(v[2] for v in key_versions)
        unclosed_count = sum(v[1] == OPEN_END and not v[2] for v in key_versions)
        if current_count > 1 or unclosed_count or overlap_count:
            expected.append(
                (key, len(key_versions), current_count, unclosed_count, overlap_count)
            )
    history_df = make_df(
        "id string, eff_from timestamp, eff_to timestamp, crnt_flag boolean", *versions
    )
    assert_rows(audit_history(history_df, ["id"]), expected)


def test_build_history_output_passes_audit():
    assert audit_history(
        build_history(
            make_df(CHANGE_SCHEMA, *generate_random_changes(6, 500, 200)), CHANGE_RULES
        ),
        ["id"],
    ).isEmpty()

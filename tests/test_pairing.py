"""Tests for fare and ride pairing against a sequential reference implementation."""

import itertools
from collections import Counter
from datetime import timedelta

import pytest
from hypothesis import given
from hypothesis import settings as limits
from hypothesis import strategies as st

from eventlens.operators.pairing import pair_once
from eventlens.plans import reconciliation
from tests.tables import at, fare, collect_sorted_rows, start, write_tables


def pair_sequentially(records, timeout):
    """Return expected outcomes for ``(ride_id, minute, side, id)`` records; side is F (fare) or R (ride)."""
    pending_by_ride, outcomes = {}, []

    def emit_unpaired(record, outcome=None):
        if record[2] == "F":
            outcomes.append((record[3], None, outcome or "unmatched_fare"))
        else:
            outcomes.append((None, record[3], outcome or "unmatched_ride"))

    for record in sorted(records, key=lambda r: (r[1], r[2] == "F", r[3])):
        ride_id, minute, side, _ = record
        pending = pending_by_ride.pop(ride_id, None)
        if pending and (ride_id is None or (timeout and minute - pending[1] > timeout)):
            emit_unpaired(pending)
        elif pending and pending[2] == side:
            emit_unpaired(pending, "overwritten")
        elif pending:
            id_by_side = {r[2]: r[3] for r in (record, pending)}
            outcomes.append((id_by_side["F"], id_by_side["R"], "matched"))
            continue
        pending_by_ride[ride_id] = record
    for record in pending_by_ride.values():
        emit_unpaired(record)
    return Counter(outcomes)


def collect_pairing_outcomes(spark, records, timeout=None):
    def create_input_df(side, id_column):
        rows = [
            (ride_id, at(minutes=m), n)
            for ride_id, m, record_side, n in records
            if record_side == side
        ]
        schema = f"ride_id BIGINT, arrived_at TIMESTAMP_NTZ, {id_column} BIGINT"
        return spark.createDataFrame(rows, schema)

    timeout_delta = timedelta(minutes=timeout) if timeout else None
    pairs_df = pair_once(
        create_input_df("F", "fare_id"), create_input_df("R", "event_id"), timeout_delta
    )
    return Counter(
        collect_sorted_rows(pairs_df, "fare.fare_id", "ride.event_id", "outcome")
    )


def test_duplicate_overwrites_pending_record(spark):
    records = [(1, minute, side, minute) for minute, side in enumerate("FFRR", 1)]
    expected = [
        (1, None, "overwritten"),
        (2, 3, "matched"),
        (None, 4, "unmatched_ride"),
    ]
    assert collect_pairing_outcomes(spark, records) == Counter(expected)


@pytest.mark.parametrize("timeout", [None, 30])
def test_matches_reference_for_all_short_arrival_sequences(spark, timeout):
    steps = list(itertools.product("FR", [0, 30, 31]))
    sequences = (
        s for length in range(1, 6) for s in itertools.product(steps, repeat=length)
    )
    records = []
    for ride_id, sequence in enumerate(sequences):
        minute = 0
        for side, gap in sequence:
            minute += gap
            records.append((ride_id, minute, side, len(records)))
    assert collect_pairing_outcomes(spark, records, timeout) == pair_sequentially(
        records, timeout
    )


@limits(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([1, 2, None]), st.integers(0, 90), st.sampled_from("FR")
        ),
        min_size=60,
    )
)
def test_matches_reference_when_hot_keys_are_split(spark, arrivals):
    records = [(*arrival, record_id) for record_id, arrival in enumerate(arrivals)]
    assert collect_pairing_outcomes(spark, records, 5) == pair_sequentially(records, 5)


def test_output_is_partitioned_by_outcome_and_overwritten_on_rerun(spark, tmp_path):
    fares = [
        fare(1, 1, at(1)),
        fare(2, 1, at(2), payment_type="CSH"),
        fare(3, 2, at(1)),
    ]
    starts = [start(1, 1, at(3), passenger_cnt=2), start(2, 3, at(1))]
    output_dir = tmp_path / "out"

    def run_and_list_partitions(name, **tables):
        reconciliation.route_outcomes(
            spark, write_tables(tmp_path / name, **tables), str(output_dir)
        )
        return {
            path.name.split("=")[1] for path in output_dir.glob("outcomes/outcome=*")
        }

    partitions = run_and_list_partitions("all", taxi_fares=fares, ride_events=starts)
    assert partitions == {"matched", "overwritten", "unmatched_fare", "unmatched_ride"}

    assert run_and_list_partitions(
        "one", taxi_fares=fares[1:2], ride_events=starts[:1]
    ) == {"matched"}
    matched_df = spark.read.parquet(f"{output_dir}/outcomes/outcome=matched")
    columns = (
        "fare.arrived_at",
        "fare.payment_type",
        "ride.arrived_at",
        "ride.passenger_cnt",
    )
    assert collect_sorted_rows(matched_df, *columns) == [(at(2), "CSH", at(3), 2)]


def test_orphan_fare_matches_nearest_start_with_lowest_id_tiebreak(spark, tmp_path):
    candidates_by_taxi = {
        1: [(5, -10), (4, 10), (3, 11)],
        2: [(7, -300), (6, -300)],
        3: [(8, 300.000001)],
    }
    candidates_by_taxi[4] = [(9, -0.5)]
    data_dir = write_tables(
        tmp_path,
        taxi_fares=[
            fare(taxi_id, None, at(1), taxi_id=taxi_id)
            for taxi_id in candidates_by_taxi
        ],
        ride_events=[
            start(event_id, event_id, at(1, 0, offset_seconds), taxi_id=taxi_id)
            for taxi_id, candidates in candidates_by_taxi.items()
            for event_id, offset_seconds in candidates
        ],
    )
    result_df = reconciliation.orphan_fare_recovery(spark, data_dir)
    assert collect_sorted_rows(result_df, "fare_id", "event_id", "gap_seconds") == [
        (1, 4, 10),
        (2, 6, -300),
        (3, None, None),
        (4, 9, -1),
    ]

"""Stored tables: sink round trip, date partitions, keyed merge, backfill and streams."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cellpulse.operators import countries, usage
from cellpulse.operators.cleaning import clean_rows
from cellpulse.plans import merge, tables
from cellpulse.schema import RECORD_COLUMNS, RECORD_SCHEMA, STORED_RECORD_SCHEMA
from cellpulse.sources import daytable, parquet as pqio
from cellpulse.streaming import incremental
from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_root

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(data_root(), "odd")


def test_sink_round_trip(spark, odd_dir, scratch_dir):
    records = tables.records(spark, odd_dir)
    target = os.path.join(scratch_dir, "records")
    back = pqio.sink_parquet(records, target)
    assert back.schema == records.schema
    assert_same_rows(back.columns, rows_of(back), records.columns, rows_of(records))
    with pytest.raises(Exception):
        pqio.sink_parquet(records, target)


def test_write_by_date(spark, odd_dir, scratch_dir):
    clean = tables.clean(spark, odd_dir)
    target = os.path.join(scratch_dir, "by-date")
    back = pqio.write_clean_by_date(clean, target)
    assert dict(back.dtypes)["date"] == "date"
    assert back.count() == clean.count()
    folders = {d for d in os.listdir(target) if d.startswith("date=")}
    assert folders == {f"date={r.date}" for r in back.select("date").distinct().collect()}
    with pytest.raises(Exception):
        pqio.write_clean_by_date(clean, target)


def test_merge_equals_whole_clean_and_is_idempotent(spark, odd_dir, scratch_dir):
    records = tables.records(spark, odd_dir)
    cutoff = F.lit("2025-11-01T00:00:00+00:00").cast("timestamp")
    table = os.path.join(scratch_dir, "clean")
    merge.upsert_clean(spark, table, records.where(F.col("landed_at") < cutoff))
    batch = records.where(F.col("landed_at") >= cutoff)
    merge.upsert_clean(spark, table, batch)
    once = merge.read_clean_table(spark, table)
    whole = tables.clean(spark, odd_dir)
    assert_same_rows(once.columns, rows_of(once), whole.columns, rows_of(whole))
    merge.upsert_clean(spark, table, batch)
    twice = merge.read_clean_table(spark, table)
    assert_same_rows(twice.columns, rows_of(twice), whole.columns, rows_of(whole))


def test_slots_of_any_size_are_kept(spark, scratch_dir):
    slots = [1_761_000_000_000_000, -1, 0, 2**63 - 1, -(2**63), None]
    batch = spark.createDataFrame([("1", s, 39, 1.0, None, None, None, None) for s in slots], RECORD_SCHEMA)
    table = os.path.join(scratch_dir, "clean")
    merge.upsert_clean(spark, table, batch)
    merge.upsert_clean(spark, table, batch)
    assert sorted(r.slot_ms for r in merge.read_clean_table(spark, table).collect()) == sorted(slots[:-1])


def test_a_batch_adds_only_its_own_rows(spark, odd_dir, scratch_dir):
    table = os.path.join(scratch_dir, "clean")
    records = tables.records(spark, odd_dir)
    merge.upsert_clean(spark, table, records, "first")
    before = {os.path.join(d, f) for d, _, names in os.walk(table) for f in names}
    one = records.where("cell_id is not null and slot_ms is not null and country_code is not null").limit(1)
    merge.upsert_clean(spark, table, one, "second")
    merge.upsert_clean(spark, table, one, "second")  # the same name is stored once
    first, second = daytable.batches(spark, table)
    added = {os.path.join(d, f) for d, _, names in os.walk(table) for f in names} - before
    assert len(second.days) == 1 and not [f for f in added if first.folder in f]
    assert len([f for f in added if f.endswith(".parquet")]) == 1
    merge.compact_clean_table(spark, table)
    assert [len(b.days) for b in daytable.batches(spark, table)] == [len(first.days) - 1, 0, 1]
    stored, whole = merge.read_clean_table(spark, table), tables.clean(spark, odd_dir)
    assert_same_rows(stored.columns, rows_of(stored), whole.columns, rows_of(whole))


def test_a_table_without_days_is_read_without_python(spark, scratch_dir):
    none = daytable.read(spark, os.path.join(scratch_dir, "none"), RECORD_SCHEMA)
    assert none.columns == [*RECORD_COLUMNS, "batch", "day"]
    assert none.count() == 0
    assert "ExistingRDD" not in none._jdf.queryExecution().toString()


def test_a_stop_before_the_log_loses_nothing(spark, odd_dir, scratch_dir, monkeypatch):
    table = os.path.join(scratch_dir, "clean")
    records = tables.records(spark, odd_dir)
    merge.upsert_clean(spark, table, records.limit(100), "first")
    held = merge.read_clean_table(spark, table).count()

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(daytable.json, "dumps", stop)
        with pytest.raises(KeyboardInterrupt):
            merge.upsert_clean(spark, table, records, "second")
    assert merge.read_clean_table(spark, table).count() == held
    merge.upsert_clean(spark, table, records, "second")
    assert merge.read_clean_table(spark, table).count() == tables.clean(spark, odd_dir).count()


def test_backfill_law(spark, odd_dir, scratch_dir):
    records = tables.records(spark, odd_dir)
    since = dt.datetime(2025, 11, 10, tzinfo=UTC)
    stored = os.path.join(scratch_dir, "daily")
    early = records.where(F.col("landed_at") < F.lit(since.isoformat()).cast("timestamp"))
    merge.store_daily_activity(usage.daily_activity(clean_rows(early.select(*RECORD_COLUMNS))), stored, "early")
    recomputed = merge.backfill_daily_activity(spark, records, stored, since)
    assert recomputed.count() > 0
    after = merge.read_daily_activity(spark, stored)
    whole = usage.daily_activity(tables.clean(spark, odd_dir))
    assert_same_rows(after.columns, rows_of(after), whole.columns, rows_of(whole))


def write_arrivals(records_parquet: str, root: str) -> int:
    """Split a records table into one file per landed_at, modification times in landing order.

    Stays in Arrow so NaN and null measures remain distinct.
    """
    import pyarrow.compute as pc

    table = pq.read_table(records_parquet)
    os.makedirs(root)
    landed = pc.unique(table["landed_at"]).to_pylist()
    for value in landed:
        group = table.filter(pc.equal(table["landed_at"], pa.scalar(value, table.schema.field("landed_at").type)))
        us = int(value.timestamp() * 1_000_000)
        dest = os.path.join(root, f"arrival-{us:020d}.parquet")
        pq.write_table(group, dest)
        os.utime(dest, ns=(us * 1000, us * 1000))
    return len(landed)


@pytest.fixture(scope="module")
def arrivals(odd_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("arrivals") / "files")
    write_arrivals(os.path.join(odd_dir, "activity_records.parquet"), root)
    return root


def _run(spark, arrivals, handler, state, files_per_batch=300):
    stream = incremental.record_stream(spark, arrivals, files_per_batch)
    incremental.run_to_completion(stream, handler, os.path.join(state, "_stream"))


@pytest.mark.parametrize(
    "handler",
    [
        lambda state: incremental.clean_stream_handler(state, "made-up-salt"),
        incremental.anomaly_alerts_handler,
        incremental.country_categories_handler,
        incremental.hourly_usage_handler,
        incremental.late_drop_handler,
    ],
    ids=["clean", "alerts", "countries", "hourly", "late"],
)
def test_a_backlog_of_small_files_is_one_batch(spark, arrivals, scratch_dir, handler):
    stream = incremental.record_stream(spark, arrivals)
    incremental.run_to_completion(stream, handler(scratch_dir), os.path.join(scratch_dir, "_stream"))
    assert len(os.listdir(arrivals)) > 500
    assert len(daytable.batches(spark, os.path.join(scratch_dir, "clean"))) == 1


def test_streaming_hourly_usage_matches_batch(spark, odd_dir, arrivals, scratch_dir):
    _run(spark, arrivals, incremental.hourly_usage_handler(scratch_dir), scratch_dir)
    got = incremental.hourly_result(spark, scratch_dir)
    want = usage.hourly_usage(tables.clean(spark, odd_dir), ordered=False)
    assert_same_rows(got.columns, rows_of(got), want.columns, rows_of(want))
    # A restart with nothing new changes nothing.
    _run(spark, arrivals, incremental.hourly_usage_handler(scratch_dir), scratch_dir)
    again = incremental.hourly_result(spark, scratch_dir)
    assert_same_rows(again.columns, rows_of(again), want.columns, rows_of(want))


def test_streaming_replay_of_a_batch_is_harmless(spark, odd_dir, arrivals, scratch_dir):
    handler = incremental.country_categories_handler(scratch_dir)
    batch = spark.read.parquet(arrivals)
    handler(batch, 0)
    handler(batch, 0)
    got = incremental.country_categories_result(spark, scratch_dir)
    want = countries.country_categories(tables.clean(spark, odd_dir))
    assert_same_rows(got.columns, rows_of(got), want.columns, rows_of(want))


def test_streaming_clean_matches_masked_batch(spark, odd_dir, arrivals, scratch_dir):
    from cellpulse.operators.records import mask_cell_ids

    _run(spark, arrivals, incremental.clean_stream_handler(scratch_dir, "fixture-salt"), scratch_dir)
    got = incremental.clean_result(spark, scratch_dir)
    want = mask_cell_ids(tables.clean(spark, odd_dir), "fixture-salt")
    assert_same_rows(got.columns, rows_of(got), want.columns, rows_of(want))


def test_streaming_clean_masks_clean_rows_only(spark, odd_dir, scratch_dir, monkeypatch):
    written = []
    append = daytable.append
    monkeypatch.setattr(daytable, "append", lambda rows, *a, **b: written.append(rows) or append(rows, *a, **b))
    incremental.clean_stream_handler(scratch_dir, "fixture-salt")(tables.records(spark, odd_dir), 0)
    plan = written[0]._jdf.queryExecution().optimizedPlan().toString()
    before_cleaning = plan[plan.index("Aggregate [") :].split("\n", 1)[1]
    assert "md5(" not in before_cleaning
    assert "md5(" in plan


def late_drop_marks(frame, horizon_ms=2 * 86_400_000):
    """Watermark of each arrival (None for the first), computed arrival by arrival."""
    marks, seen = [], None
    for landed, group in frame.sort_values("landed_at").groupby("landed_at", sort=True):
        marks.append((landed.to_pydatetime(), None if seen is None else int(seen - horizon_ms)))
        keyed = group.dropna(subset=["cell_id", "slot_ms", "country_code"])
        if len(keyed):
            m = keyed["slot_ms"].max()
            seen = m if seen is None else max(seen, m)
    return marks


def test_streaming_late_drop_matches_brute_force(spark, odd_dir, arrivals, scratch_dir):
    _run(spark, arrivals, incremental.late_drop_handler(scratch_dir), scratch_dir, 150)
    got = incremental.hourly_result(spark, scratch_dir)
    frame = pq.read_table(os.path.join(odd_dir, "activity_records.parquet")).to_pandas()
    marks = spark.createDataFrame(late_drop_marks(frame), "landed_at timestamp, wm long")
    records = tables.records(spark, odd_dir).join(marks, "landed_at")
    late = F.col("wm").isNotNull() & (F.col("slot_ms") + 600_000 <= F.col("wm"))
    kept = records.where(~F.coalesce(late, F.lit(False)))
    assert incremental.dropped_rows(spark, scratch_dir) == records.count() - kept.count()
    want = usage.hourly_usage(clean_rows(kept.select(*RECORD_COLUMNS)), ordered=False)
    assert_same_rows(got.columns, rows_of(got), want.columns, rows_of(want))


def test_late_drop_reads_a_batch_once_to_merge_it(spark, arrivals, scratch_dir, monkeypatch):
    plans = []
    upsert = incremental.upsert_clean

    def watched(spark, path, rows, name):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return upsert(spark, path, rows, name)

    monkeypatch.setattr(incremental, "upsert_clean", watched)
    incremental.late_drop_handler(scratch_dir)(spark.read.parquet(arrivals), 0)
    assert plans[0].count("Relation [cell_id") == 1


def test_late_drop_counts_odd_rows(spark, scratch_dir):
    day = 86_400_000
    measures = (1.0, None, None, None, None, "made-up.tsv")
    first, second, third = (dt.datetime(2025, 11, d, tzinfo=UTC) for d in (1, 2, 3))
    batches = [
        [("1", 9 * day, 39, *measures, first), (None, 99 * day, 39, *measures, first), ("1", None, 39, *measures, first)],
        [
            ("1", 0, 39, *measures, second),
            ("1", 0, 39, *measures, second),  # a copy counts again
            (None, 0, 39, *measures, second),  # so does a late row without a key
            ("2", None, 39, *measures, second),
            ("2", 8 * day, 39, *measures, second),
            ("3", 0, 39, *measures, None),  # without an arrival there is no watermark
        ],
        [],
        [("4", 7 * day - 600_000, 39, *measures, third), ("5", 7 * day, 39, *measures, third)],
    ]
    handler = incremental.late_drop_handler(scratch_dir)
    for i, rows in enumerate(batches):
        batch = spark.createDataFrame(rows, STORED_RECORD_SCHEMA)
        handler(batch, i)
        handler(batch, i)  # a replay changes nothing
    assert incremental.dropped_rows(spark, scratch_dir) == 4
    assert {r.cell_id for r in incremental.hourly_result(spark, scratch_dir).collect()} == {"1", "2", "3", "5"}

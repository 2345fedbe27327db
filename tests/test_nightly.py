"""The nightly job: laws of the clean table and its reports, also after a stop halfway."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from cellpulse.operators.cleaning import clean_rows
from cellpulse.operators.records import mask_cell_ids
from cellpulse.plans import merge, nightly
from cellpulse.plans.reports import REPORTS, hourly_totals, report_rows
from cellpulse.sources import lines as L
from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_root
from tests.rawfiles import write_line_files

SALT = "made-up-salt"


@pytest.fixture
def landing(tmp_path):
    """Raw files with the times at which they landed."""
    source = os.path.join(data_root(), "odd", "activity_lines.parquet")
    root = str(tmp_path / "landing")
    write_line_files(source, root)
    landed = pq.read_table(source, columns=["file_path", "landed_at"]).to_pandas().groupby("file_path").landed_at.max()
    for path, time in landed.items():
        os.utime(root + path, (time.timestamp(), time.timestamp()))
    return root


def check_laws(spark, landing, state):
    lines = L.read_line_files(spark, landing)
    clean = mask_cell_ids(clean_rows(L.accepted_records(lines)), SALT)
    stored = merge.read_clean_table(spark, f"{state}/clean")
    assert_same_rows(stored.columns, rows_of(stored), clean.columns, rows_of(clean))
    for name in REPORTS:
        got = nightly.read_report(spark, state, name)
        want = report_rows(name, hourly_totals(clean), clean).select(*got.columns)
        assert_same_rows(got.columns, rows_of(got), want.columns, rows_of(want))
    rejects = L.ingest_rejects(lines)
    assert sorted(nightly.read_rejects(spark, state).collect()) == sorted(rejects.collect())


def test_runs_add_up_to_one_cleaning(spark, landing, scratch_dir):
    log = nightly.nightly_refresh(spark, landing, scratch_dir, SALT).collect()
    assert len(log) > 1 and [r.run_date for r in log] == sorted({r.run_date for r in log})
    check_laws(spark, landing, scratch_dir)
    assert sum(r.new_keys for r in log) == merge.read_clean_table(spark, f"{scratch_dir}/clean").count()
    assert nightly.nightly_refresh(spark, landing, scratch_dir, SALT).collect() == log
    check_laws(spark, landing, scratch_dir)


@pytest.mark.parametrize("step", ["_take_files", "_update_reports", "weekly_anomalies"])
def test_a_stopped_run_is_repeated_without_loss(spark, landing, scratch_dir, monkeypatch, step):
    calls = []
    whole = getattr(nightly, step)

    def stop(*args):
        calls.append(args)
        if len(calls) == 2:
            raise KeyboardInterrupt
        return whole(*args)

    with monkeypatch.context() as patch:
        patch.setattr(nightly, step, stop)
        with pytest.raises(KeyboardInterrupt):
            nightly.nightly_refresh(spark, landing, scratch_dir, SALT)
    again = nightly.nightly_refresh(spark, landing, scratch_dir, SALT).collect()
    check_laws(spark, landing, scratch_dir)
    assert again == nightly.nightly_refresh(spark, landing, f"{scratch_dir}/fresh", SALT).collect()


def test_corrections_replace_smaller_values_only(spark, scratch_dir):
    root, state = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "state")
    os.makedirs(root)

    def land(name, day, *rows):  # made-up lines; line 1 is the header
        path = os.path.join(root, name)
        with open(path, "w") as out:
            out.write("".join(f"{row}\n" for row in ["header", *rows]))
        time = dt.datetime(2025, 11, day, 9, tzinfo=dt.timezone.utc).timestamp()
        os.utime(path, (time, time))

    land("a.tsv", 3, "1\t0\t39\t5\t\t\t\t", "2\t0\t39\t5\t\t\t\t", "bad")
    land("b.tsv", 4, "1\t0\t39\t4\t\t\t\t", "2\t0\t39\t6\t\t\t\t", "2\t86400000\t39\t1\t\t\t\t")
    land("_c.tsv", 5)
    log = nightly.nightly_refresh(spark, root, state, SALT).collect()
    day = [dt.date(2025, 11, d) for d in range(1, 6)]
    assert [tuple(r) for r in log] == [(day[2], 1, 3, 1, 2, 0, 1), (day[3], 1, 3, 0, 1, 1, 2), (day[4], 1, 0, 0, 0, 0, 0)]
    assert sorted(r.sms_in for r in merge.read_clean_table(spark, f"{state}/clean").collect()) == [1.0, 5.0, 6.0]

"""Raw line files: line table, parsing, rejects, audits and the cleaning job."""

import os
import time

import pytest

from cellpulse.operators.cleaning import clean_rows
from cellpulse.plans import ingest
from cellpulse.sources import daytable, landing, lines as L
from cellpulse.sources.files import list_files
from cellpulse.streaming import incremental
from tests.conftest import data_root
from tests.rawfiles import brute_force, same_value, write_line_files


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def landed(request, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("landing"))
    files = write_line_files(
        os.path.join(data_root(), request.param, "activity_lines.parquet"), root
    )
    return root, files


def test_line_table_round_trips(spark, landed):
    root, files = landed
    got = {(r.file_path, r.line_no): r.line for r in L.read_line_files(spark, root).collect()}
    want = {(p, i): line for p, ls in files.items() for i, line in enumerate(ls, start=1)}
    assert got == want


def test_parse_matches_plain_python(spark, landed):
    root, files = landed
    parsed = L.parse_lines(L.read_line_files(spark, root)).collect()
    expected = {(p, n): (reason, vals) for p, n, reason, vals in brute_force(files)}
    assert len(parsed) == len(expected)
    for row in parsed:
        reason, vals = expected[(row.file_path, row.line_no)]
        assert row.reason == reason, (row, reason)
        if reason != "malformed":
            got = (row.cell_id, row.slot_ms, row.country_code, row.sms_in, row.sms_out,
                   row.call_in, row.call_out, row.internet)
            assert all(same_value(a, b) for a, b in zip(got, vals)), (got, vals)


def test_audit_balances(spark, landed):
    root, files = landed
    lines = L.read_line_files(spark, root)
    audit = ingest.ingest_audit(lines).collect()[0]
    truth = brute_force(files)
    accepted = [v for _, _, r, v in truth if r is None]
    assert audit.input_rows == len(truth)
    assert audit.malformed_rows == sum(1 for t in truth if t[2] == "malformed")
    assert audit.missing_key_rows == sum(1 for t in truth if t[2] == "missing_key")
    assert audit.output_rows == len({v[:3] for v in accepted})
    assert audit.input_rows == (
        audit.output_rows + audit.duplicate_rows + audit.malformed_rows + audit.missing_key_rows
    )
    per_file = ingest.file_audit(lines).collect()
    assert len(per_file) == len(files)
    assert sum(r.data_lines for r in per_file) == audit.input_rows
    assert sum(r.malformed_lines for r in per_file) == audit.malformed_rows
    for r in per_file:
        assert r.data_lines == r.accepted_lines + r.malformed_lines + r.missing_key_lines


def test_clean_records_job(spark, landed, scratch_dir):
    root, files = landed
    lines = L.read_line_files(spark, root)
    out = os.path.join(scratch_dir, "ingest")
    report = ingest.clean_records(spark, lines, out, salt="fixture-salt")
    audit = ingest.ingest_audit(lines).collect()[0]
    assert report.input_rows == audit.input_rows
    assert report.output_rows == audit.output_rows
    assert report.duplicate_rows == audit.duplicate_rows
    assert report.malformed_rows == audit.malformed_rows
    stored = spark.read.parquet(report.clean_path)
    assert stored.count() == audit.output_rows
    rejects = spark.read.parquet(report.rejects_path)
    assert rejects.columns == ["file_path", "line_no", "reason"]
    assert rejects.count() == audit.malformed_rows + audit.missing_key_rows
    assert len(report.preview) == 10
    keys = [(r["cell_id"], r["slot_ms"], r["country_code"]) for r in report.preview]
    assert keys == sorted(keys)
    with pytest.raises(FileExistsError):
        ingest.clean_records(spark, lines, out, salt="fixture-salt")
    with pytest.raises(ValueError):
        ingest.clean_records(spark, lines, out + "-2", salt="")


def test_scan_tsv_keeps_missing_keys_and_repeats(spark, landed):
    root, files = landed
    rows = L.scan_tsv(L.read_line_files(spark, root)).count()
    truth = brute_force(files)
    assert rows == sum(1 for t in truth if t[2] != "malformed")


def test_landing_copy_is_byte_identical(spark, landed, scratch_dir):
    root, files = landed
    target = os.path.join(scratch_dir, "copy")
    table = landing.ingest_directory(spark, root, target)
    for path in files:
        with open(root + path, "rb") as a, open(target + path, "rb") as b:
            assert a.read() == b.read()
    assert table.count() == sum(len(v) for v in files.values())
    landed = {
        os.path.join(d, f)[len(target):] for d, _, names in os.walk(target) for f in names
    }
    assert landed == set(files)
    with pytest.raises(FileExistsError):
        landing.land_directory(spark, root, target)


def test_dirty_lines_fixture(spark, scratch_dir):
    # Made-up feed lines covering each reject reason; commas in the spec stand for tabs.
    lines = [
        "cell_id\tslot_ms\tcountry_code\tsms_in\tsms_out\tcall_in\tcall_out\tinternet",
        "1\t1385852400000\t39\t1\t2\t3\t4\t5",
        "1\t1385852400000\t39\t9\t9\t9\t9\t9",
        "1\t1385853000000\t39\t\t2\t\t\t\r",
        "2\t1385852400000\t\t1\t1\t1\t1\t1",
        "\t1385852400000\t39\t1\t1\t1\t1\t1",
        "2\toops\t39\t1\t1\t1\t1\t1",
        "3\t1385852400000\t39\t1",
        "4\t1385852400000\t39\t1\t1\t1\t1\toops",
        "",
        "5\t1385852400000\t4294967296\t1\t1\t1\t1\t1",
    ]
    root = os.path.join(scratch_dir, "raw")
    os.makedirs(os.path.join(root, "day"))
    with open(os.path.join(root, "day", "f.tsv"), "w", encoding="utf-8") as out:
        out.write("".join(line + "\n" for line in lines))
    table = L.read_line_files(spark, root)
    reasons = {r.line_no: r.reason for r in L.parse_lines(table).collect()}
    assert reasons == {
        2: None, 3: None, 4: None, 5: "missing_key", 6: "missing_key",
        7: "malformed", 8: "malformed", 9: "malformed", 11: "malformed",
    }
    clean = clean_rows(L.accepted_records(table)).orderBy("slot_ms").collect()
    assert len(clean) == 2
    assert (clean[0].sms_in, clean[0].internet) == (9.0, 9.0)
    assert (clean[1].sms_in, clean[1].sms_out) == (0.0, 2.0)
    audit = ingest.ingest_audit(table).collect()[0]
    assert (audit.input_rows, audit.output_rows, audit.duplicate_rows) == (9, 2, 1)
    assert (audit.malformed_rows, audit.missing_key_rows) == (4, 2)


def test_headerless_feed_and_strict_mode(spark, scratch_dir):
    # Made-up feed without a header line, with one malformed line.
    root = os.path.join(scratch_dir, "raw")
    os.makedirs(os.path.join(root, "day"))
    with open(os.path.join(root, "day", "f.tsv"), "w", encoding="utf-8") as out:
        out.write("1\t0\t39\t1\t1\t1\t1\t1\n2\tbad\t39\t1\t1\t1\t1\t1\n")
    table = L.read_line_files(spark, root)
    assert L.scan_tsv(table, header=False).count() == 1
    assert L.scan_tsv(table).count() == 0
    with pytest.raises(ValueError):
        ingest.clean_records(spark, table, os.path.join(scratch_dir, "out"), "salt",
                             header=False, on_invalid="fail")


@pytest.fixture
def small_files(tmp_path):
    """A thousand made-up feed files of a header and one line."""
    for k in range(1000):
        folder = tmp_path / str(k % 3)
        folder.mkdir(exist_ok=True)
        (folder / f"{k}.tsv").write_text(f"header\n{k}\t0\t39\t1\t\t\t\t\n")
    return str(tmp_path)


def test_a_backlog_of_small_line_files_is_one_batch(spark, small_files, scratch_dir):
    handler = incremental.ingest_audit_handler(scratch_dir, small_files)
    incremental.run_to_completion(incremental.line_file_stream(spark, small_files), handler, f"{scratch_dir}/_stream")
    assert len(daytable.batches(spark, f"{scratch_dir}/keys")) == 1
    assert incremental.ingest_audit_result(spark, scratch_dir).first().output_rows == 1000


def test_listing_starts_no_process_for_each_file(spark, small_files):
    start = time.monotonic()
    assert list_files(spark, small_files).count() == 1000
    assert time.monotonic() - start < 4  # seconds; a process takes about 10 ms

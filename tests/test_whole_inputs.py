"""Inputs that are easily lost or miscounted: odd file names, rounding, old files."""

import os

import pytest
from pyspark.sql import functions as F

from cellpulse.functions.masking import mask_cell_id
from cellpulse.operators.areas import normalised_area
from cellpulse.sources.landing import land_directory
from cellpulse.sources.lines import read_line_files
from cellpulse.streaming.incremental import record_stream


def test_masks_whose_digits_lie_near_a_carry(spark):
    ids = spark.createDataFrame([("469578",), ("3385954",)], "cell_id string")
    masks = {r.cell_id: r.m for r in ids.select("cell_id", mask_cell_id("cell_id", "fixture-salt").alias("m")).collect()}
    assert masks == {
        "469578": "58118842417995636143397080909999996170",
        "3385954": "269431044027340025868515972049999999534",
    }


def test_landing_keeps_every_file_and_name(spark, scratch_dir):
    source = os.path.join(scratch_dir, "in")
    names = ["a+b.tsv", "a b.tsv", "50%.tsv", "_x.tsv", ".x.tsv", "empty.tsv", f"deep{source}/a b.tsv"]
    for i, name in enumerate(names):
        path = os.path.join(source, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as f:
            f.write("" if name == "empty.tsv" else f"line {i}\n")
    target = os.path.join(scratch_dir, "out")
    assert land_directory(spark, source, target)["files"] == len(names)
    for name in names:
        with open(os.path.join(source, name), "rb") as a, open(os.path.join(target, name), "rb") as b:
            assert a.read() == b.read()
    read = {r.file_path: r.line for r in read_line_files(spark, target).collect()}
    seen = [n for n in names if n != "empty.tsv"]
    assert read == {f"/{n}": f"line {names.index(n)}" for n in seen}


@pytest.mark.parametrize("split_bytes", [1, 2, 7, 64, 1000])
def test_line_numbers_across_splits(spark, scratch_dir, split_bytes):
    # Made-up lines, some longer than a split, some empty, with and without a last newline.
    texts = ["a\nbb\n\n\nccc", "x" * 50 + "\n" + "y\n" * 9, "\n", "\n\n", "one", "é\r\nü\n", "q\n" * 40 + "end"]
    for i, text in enumerate(texts):
        with open(os.path.join(scratch_dir, f"{i}.tsv"), "wb") as out:
            out.write(text.encode())
    lines = read_line_files(spark, scratch_dir, split_bytes)
    expected = []
    for i, text in enumerate(texts):
        own = text.split("\n")
        expected += [(f"/{i}.tsv", n, line) for n, line in enumerate(own[:-1] if own[-1] == "" else own, start=1)]
    assert sorted(lines.select("file_path", "line_no", "line").collect()) == sorted(expected)


def test_area_names_lose_all_outer_and_double_spaces(spark):
    rows = spark.createDataFrame([("\t Porta  Nuova  ",), (None,)], "area_name string")
    assert [r.a for r in rows.select(normalised_area().alias("a")).collect()] == ["porta nuova", None]


def test_stream_reads_files_of_any_age(spark, scratch_dir):
    from cellpulse.schema import STORED_RECORD_SCHEMA

    folder = os.path.join(scratch_dir, "arrivals")
    for _ in range(2):
        spark.range(1).select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in STORED_RECORD_SCHEMA]
        ).coalesce(1).write.mode("append").parquet(folder)
    first = sorted(n for n in os.listdir(folder) if n.endswith(".parquet"))[0]
    os.utime(os.path.join(folder, first), (1_600_000_000, 1_600_000_000))
    query = (
        record_stream(spark, folder, files_per_batch=1)
        .writeStream.format("memory")
        .queryName("arrivals_of_any_age")
        .option("checkpointLocation", os.path.join(scratch_dir, "stream"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    assert spark.table("arrivals_of_any_age").count() == 2

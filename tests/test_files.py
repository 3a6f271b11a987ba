"""Tests for file I/O: splitting large CSV files, export reruns and versioned tables."""

from functools import partial
from itertools import product
from pathlib import Path
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from tests import brute_force
from tests.support import (
    assert_same_rows,
    dying_at,
    create_df,
    read_snapshot_rows,
    collect_tuples,
)
from trackfeed.feeds.exports import read_records
from trackfeed.operators.partitioning import shuffle_partition_count
from trackfeed.plans import conversion
from trackfeed.schemas import CSV_RECORD
from trackfeed.sources.csv_files import read_csv_texts
from trackfeed.sources.files import read_folder, write_folder
from trackfeed.sources.versioned import overwrite_versioned, read_versioned


def test_splitting_files_preserves_records(spark, box, odd_dir):
    splits_df = read_csv_texts(spark, box.csv_folder(), piece_bytes=700)
    files = read_snapshot_rows(odd_dir, "csv_exports")
    assert splits_df.count() > 2 * len(files)
    assert_same_rows(
        read_records(splits_df).select(*CSV_RECORD.names, "shape"),
        [row[2:] for row in brute_force.csv_records(files)],
    )


def test_file_splits_are_distributed_across_all_partitions(spark, tmp_path):
    num_partitions = shuffle_partition_count(spark.range(1))
    (tmp_path / "large.csv").write_text("Red\n" * 25 * num_partitions)
    splits_df = read_csv_texts(spark, str(tmp_path), piece_bytes=100)
    assert (
        len(set(collect_tuples(splits_df.selectExpr("spark_partition_id()"))))
        == num_partitions
    )


def test_enrich_csv_splits_large_files(spark, box):
    data_path = box.path("data")
    lookup_path = box.path("lookup")
    write_folder(box.read("status_feed").drop("landed_at"), data_path, "csv")
    write_folder(box.read("line_lookup"), lookup_path, "csv")
    Path(data_path, "small.csv").write_text(
        "id,timedetails,line,status,reason,delay_time,route\n1,,Red"
    )
    unsplit_df = conversion.enrich_csv(spark, data_path, lookup_path, "line")
    split_df = conversion.enrich_csv(
        spark, data_path, lookup_path, "line", piece_bytes=5000
    )
    assert split_df.rdd.getNumPartitions() > unsplit_df.rdd.getNumPartitions()
    assert_same_rows(split_df, unsplit_df)


def test_split_and_unsplit_reads_match_with_malformed_quotes(spark, tmp_path):
    # The files are intentionally malformed.
    rng = Random(1)
    records = [f'{n},"two\nlines",x' if n != 7 else '7,5" pipe,x' for n in range(200)]
    (tmp_path / "stray").write_text("\n".join(["Line,Reason,Route", *records]))
    for file_index in range(60):
        prefix = rng.choice(
            ["", "\ufeff", "\r\n", '"x\n",', '\ufeff"x\n",', '"', 'x",']
        )
        noise = "".join(rng.choices('"",,\n\n\raé', k=200))
        (tmp_path / f"{file_index}.txt").write_bytes(
            f"{prefix}Line,Reason,Route\n{noise}".encode()
        )
    unsplit_df, split_df = (
        read_csv_texts(spark, str(tmp_path), size) for size in (10**6, 23)
    )
    unsplit_df, split_df = (
        read_records(df).drop("record_no") for df in (unsplit_df, split_df)
    )
    assert unsplit_df.filter("file_name = 'stray'").count() == 200
    assert_same_rows(split_df, unsplit_df)


@pytest.mark.parametrize("piece_bytes", [10**6, 200])
def test_enrich_csv_validates_headers_regardless_of_split_size_or_file_name(
    spark, tmp_path, piece_bytes
):
    data_path = tmp_path / "data"
    lookup_path = tmp_path / "lookup"
    body = "Red,1,2\n" * 100
    files = {
        data_path / "a.csv": f"line,,v\n{body}",
        data_path / "b.txt": f"Line,,V\n{body}",
        data_path / "c": "",
    }
    for path, text in {**files, lookup_path / "lines": "line,code\nRed,007"}.items():
        path.parent.mkdir(exist_ok=True)
        path.write_text(text)
    enrich = partial(
        conversion.enrich_csv,
        spark,
        str(data_path),
        str(lookup_path),
        "line",
        piece_bytes,
    )
    assert_same_rows(
        enrich().select("line", "_c1", "v", "code"), [("Red", "1", "2", "007")] * 200
    )
    assert len(enrich().columns) == 4
    (data_path / "d.csv").write_text(f"v,,line\n{body}")
    with pytest.raises(Exception, match="does not have the header"):
        enrich().collect()


def test_large_file_is_read_unsplit_when_task_filesystem_is_unavailable(
    spark, tmp_path
):
    (tmp_path / "far.csv").write_text(text := "Line\n" + "Red\n" * 100)
    with patch("trackfeed.storage.task_filesystem", side_effect=OSError):
        assert collect_tuples(read_csv_texts(spark, str(tmp_path), piece_bytes=50)) == [
            ("far.csv", text)
        ]


def test_delimited_read_fails_on_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_folder(spark, str(tmp_path), "csv").collect()


def test_delimited_round_trip_preserves_special_characters(spark, tmp_path):
    texts = ["".join(chars) for chars in product('\r\n\0\ufeff"\\,\t #a', repeat=3)]
    source_df = create_df(
        spark, [(text, text) for text in texts], "first string, last string"
    )
    exported_df = conversion.export_formats(source_df, str(tmp_path), ["csv", "tsv"])
    assert_same_rows(exported_df.drop("format"), collect_tuples(source_df) * 2)


def test_export_rerun_overwrites_without_dropping_rows_as_headers(spark, tmp_path):
    source_df = spark.range(0, 6, 1, 2)
    conversion.export_formats(spark.range(100, 103), str(tmp_path), ["tsv", "json"])
    exported_df = conversion.export_formats(source_df, str(tmp_path), ["tsv", "json"])
    assert_same_rows(
        exported_df,
        [(file_format, n) for file_format in ("tsv", "json") for n in range(6)],
    )


def test_versioned_table_exposes_only_completed_commits(spark, tmp_path):
    def commit(text):
        overwrite_versioned(create_df(spark, [(text,)], "text string"), str(tmp_path))

    with pytest.raises(FileNotFoundError):
        read_versioned(spark, str(tmp_path))
    commit("first")
    with dying_at("trackfeed.sources.versioned.write_note"):
        commit("unfinished")
    assert collect_tuples(read_versioned(spark, str(tmp_path))) == [("first",)]
    commit("second")
    assert collect_tuples(read_versioned(spark, str(tmp_path))) == [("second",)]
    assert collect_tuples(read_versioned(spark, str(tmp_path), version=0)) == [
        ("first",)
    ]


def test_delta_table_overwrite_delegates_to_delta_writer(spark, tmp_path):
    (tmp_path / "_delta_log").mkdir()
    with patch.object(DataFrameWriter, "format") as mock_format:
        overwrite_versioned(spark.range(1), str(tmp_path))
    mock_format.assert_called_once_with("delta")
    assert [entry.name for entry in tmp_path.iterdir()] == ["_delta_log"]

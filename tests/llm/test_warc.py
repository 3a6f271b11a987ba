"""Tests for WARC round trips and replica audits, using synthetic pages and simulated corruption."""

import gzip
import shutil
from datetime import datetime
from unittest.mock import patch

import pytest

from tests.llm.corpora import TextGenerator, with_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_tuples
from trackfeed.llm import fixity, warc
from trackfeed.llm.fixity import audit_replicas
from trackfeed.llm.warc import read_warc, write_warc

PAGE_SCHEMA = "page_id bigint, url string, html string"
CAPTURED_AT = datetime(2025, 1, 1)
SMALL_TREE_OPTIONS = {"range_bytes": 1024, "fan_out": 4}


def make_page_url(page_id):
    return f"https://example.org/{page_id}"


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    """Return a folder of four archives and an index of page ID to (archive, offset, length)."""
    folder = tmp_path_factory.mktemp("archives")
    generator = TextGenerator(1)
    pages_df = create_df(
        spark,
        [(n, make_page_url(n), generator.text(60)) for n in range(200)],
        PAGE_SCHEMA,
    ).coalesce(1)
    index_df = write_warc(pages_df, str(folder), CAPTURED_AT, archive_bytes=22_000)
    return folder, {
        page_id: tuple(location) for page_id, *location in collect_tuples(index_df)
    }


def create_replicas(folder, base_dir, *names):
    return {name: str(shutil.copytree(folder, base_dir / name)) for name in names}


def flip_bit(folder, archive, offset):
    data = bytearray((folder / archive).read_bytes())
    data[offset] ^= 1
    (folder / archive).write_bytes(data)


def test_edge_case_pages_round_trip(spark, tmp_path):
    nested = "é\r\n\r\nWARC/1.1\r\n\r\n"
    long_page = TextGenerator(2).text(500_000)
    rows = [(1, None, None), (2, "", ""), (-3, "a b\r\nc", nested), (4, "u", long_page)]
    pages_df = create_df(
        spark, [*rows, rows[2], (4, "u", "<"), (None, "v", "x")], PAGE_SCHEMA
    )
    folder = tmp_path / "with space"
    index_df = write_warc(with_conflicting_columns(pages_df), str(folder), CAPTURED_AT)
    records_df = read_warc(spark, str(folder)).join(
        index_df, ["archive", "offset", "length"], "full"
    )
    actual = collect_tuples(records_df.select("page_id", "url", "content"))
    assert_same_rows(
        [
            (page_id, url, block.partition(b"\r\n\r\n")[2].decode())
            for page_id, url, block in actual
        ],
        [(1, None, ""), (2, "", ""), (-3, "a%20b%0D%0Ac", nested), (4, "u", long_page)],
    )
    for archive in folder.iterdir():
        header, _, rest = gzip.decompress(archive.read_bytes()).partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        assert rest[int(header.rpartition(b"Content-Length: ")[2]) :].startswith(
            b"\r\n\r\n"
        )


def test_split_read_of_large_archive_matches_unsplit_read(spark, archived, tmp_path):
    first, second, *_ = (
        archive.read_bytes() for archive in sorted(archived[0].iterdir())
    )
    # Without compression, the records of a nested archive look like top-level records.
    outer_record = gzip.compress(b"WARC/1.1\r\n\r\n" + second[:9000], compresslevel=0)
    data = (
        b"junk"
        + first
        + outer_record
        + second[:5000]
        + bytes(9000)
        + second
        + first[:100]
    )
    (tmp_path / "large.warc.gz").write_bytes(data)
    (tmp_path / "small.warc.gz").write_bytes(first[:3000])
    unsplit_rows = collect_tuples(read_warc(spark, str(tmp_path)))
    assert ("large.warc.gz", 4 + len(first), len(outer_record)) in [
        row[:3] for row in unsplit_rows
    ]

    with patch.object(warc, "_dealt_out", wraps=warc._dealt_out) as distribute_spy:
        assert_same_rows(
            read_warc(spark, str(tmp_path), split_bytes=4000), unsplit_rows
        )
    split_sizes = [
        size
        for (size,) in collect_tuples(
            distribute_spy.call_args.args[0].selectExpr("end - start")
        )
    ]
    assert (
        distribute_spy.call_count > 2
        and sum(split_sizes) == len(data) + 3000
        and max(split_sizes) < 14_000
    )


def test_majority_vote_locates_each_corruption_type(spark, archived, tmp_path):
    folder, index = archived
    replicas = create_replicas(folder, tmp_path, "a", "b", "c")
    flip_bit(tmp_path / "a", index[7][0], index[7][1] + 100)
    # The gzip header timestamp is not checksummed, so this record stays readable.
    flip_bit(tmp_path / "b", index[30][0], index[30][1] + 4)
    last_archive = index[199][0]
    last_offset = index[199][1]
    original_bytes = (folder / last_archive).read_bytes()
    (tmp_path / "b" / last_archive).write_bytes(original_bytes[:last_offset])
    (tmp_path / "c" / last_archive).write_bytes(
        original_bytes + original_bytes[last_offset:]
    )
    emptied_archive = index[80][0]
    (tmp_path / "c" / emptied_archive).write_bytes(b"")

    def make_finding(page_id, replica, kind):
        return (
            index[page_id][0],
            replica,
            *index[page_id][1:],
            make_page_url(page_id),
            kind,
        )

    intact_archives = {archive for archive, _, _ in index.values()} - {
        index[7][0],
        last_archive,
        emptied_archive,
    }
    assert intact_archives
    assert_same_rows(
        audit_replicas(spark, replicas, **SMALL_TREE_OPTIONS),
        [
            make_finding(7, "a", "corrupt"),
            make_finding(30, "b", "altered"),
            make_finding(199, "b", "missing"),
            (
                last_archive,
                "c",
                len(original_bytes),
                index[199][2],
                make_page_url(199),
                "unexpected",
            ),
            *(
                make_finding(n, "c", "missing")
                for n in index
                if index[n][0] == emptied_archive
            ),
            *(
                (archive, None, None, None, None, "intact")
                for archive in intact_archives
            ),
        ],
    )


def test_audit_traverses_only_corrupted_branch(spark, archived, tmp_path):
    folder, index = archived
    replicas = create_replicas(folder, tmp_path, "first", "second")
    flip_bit(tmp_path / "first", *index[20][:2])
    with patch.object(fixity, "_findings", wraps=fixity._findings) as findings_spy:
        findings_df = audit_replicas(spark, replicas, **SMALL_TREE_OPTIONS).filter(
            "finding <> 'intact'"
        )
    assert collect_tuples(findings_df.select("replica", "url", "finding")) == [
        ("first", make_page_url(20), "corrupt")
    ]
    assert findings_spy.call_args.args[0].count() <= 2 * 3


def test_reports_corruption_shared_by_all_replicas(spark, archived, tmp_path):
    folder, index = archived
    replicas = create_replicas(folder, tmp_path, "first", "second")
    for name in replicas:
        flip_bit(tmp_path / name, index[5][0], index[5][1] + 50)
    findings_df = audit_replicas(spark, replicas).filter("finding = 'corrupt'")
    assert_same_rows(
        findings_df["replica", "offset"], [(name, index[5][1]) for name in replicas]
    )


def test_empty_table(spark, tmp_path):
    assert write_warc(
        create_df(spark, [], PAGE_SCHEMA), str(tmp_path), CAPTURED_AT
    ).isEmpty()
    assert audit_replicas(spark, {"only": str(tmp_path)}).isEmpty()

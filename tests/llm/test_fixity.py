"""Tests for WARC fixity checks, using synthetic pages and deliberately corrupted replicas."""

import gzip
import random
import shutil
from datetime import UTC, datetime

import pytest

from stridelake.llm import fixity, warc
from stridelake.scratch import ScratchDirectory
from tests.builders import make_df
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.texts import LONG_TEXT, random_words

PAGES_SCHEMA = "page_id long, url string, html string, file string"
CRAWLED_AT = datetime(2025, 1, 1, tzinfo=UTC)


@pytest.fixture(scope="module")
def primary(spark, tmp_path_factory):
    rows = [
        (i, f"https://example.org/{i}", " ".join(random_words(i, 200)))
        for i in range(200)
    ]
    replica_dir = tmp_path_factory.mktemp("warc") / "the primary"
    warc.write_warc(
        make_df(spark, PAGES_SCHEMA, rows).coalesce(1),
        str(replica_dir),
        CRAWLED_AT,
        40_000,
    )
    return replica_dir


def build_merkle_tree(spark, replica_dir, tree_dir):
    return fixity.MerkleTree.build(
        spark, str(replica_dir), str(tree_dir), block_bytes=4096, fan_out=4
    )


def test_edge_case_pages_round_trip_through_standard_gzip(spark, tmp_path):
    rows = [
        (None, None, None),
        *[(1, "http://a/é\r\nX: y", "\r\n\r\nWARC/1.1")] * 2,
        (2, "b", LONG_TEXT),
    ]
    written_files = warc.write_warc(
        make_df(spark, PAGES_SCHEMA, rows).coalesce(1), f"{tmp_path}/w", CRAWLED_AT
    )
    ((name, size),) = collect_sorted_rows(written_files)
    file_bytes = (tmp_path / "w" / name).read_bytes()
    records = warc.scan_warc(spark, f"{tmp_path}/w").orderBy("offset").collect()
    assert [record.url for record in records] == [
        "",
        *["http://a/é%0D%0AX:%20y"] * 2,
        "b",
    ]
    assert sum(record.length for record in records) == size == len(file_bytes)
    for record, (_, _, html) in zip(records, rows):
        record_bytes = gzip.decompress(file_bytes[record.offset :][: record.length])
        header, body = record_bytes.split(b"\r\n\r\n", 1)
        assert body == (html or "").encode() + b"\r\n\r\n"
        assert header.endswith(b"Content-Length: %d" % (len(body) - 4))
    with pytest.raises(FileExistsError):
        warc.write_warc(make_df(spark, PAGES_SCHEMA, rows), f"{tmp_path}/w", CRAWLED_AT)


def test_locates_each_corruption_type_by_traversing_only_affected_branches(
    spark, primary, tmp_path
):
    left = build_merkle_tree(spark, primary, tmp_path / "left")
    assert fixity.locate_corruption(left, left).isEmpty()

    mirror = shutil.copytree(primary, tmp_path / "mirror")
    bit_flipped, truncated, byte_deleted, *_, emptied = sorted(
        path.name for path in mirror.iterdir()
    )
    offsets = {name: [] for name in (bit_flipped, truncated, byte_deleted, emptied)}
    for name, offset in sorted(collect_sorted_rows(left.nodes(5), "file", "offset")):
        offsets.get(name, []).append(offset)
    data = {name: bytearray((mirror / name).read_bytes()) for name in offsets}
    data[bit_flipped][offsets[bit_flipped][7] + 50] ^= 1
    del data[truncated][offsets[truncated][-2] + 20 :]
    del data[byte_deleted][offsets[byte_deleted][-2] + 20]
    data[emptied].clear()
    for name, content in data.items():
        (mirror / name).write_bytes(content)

    right = build_merkle_tree(spark, mirror, tmp_path / "right")
    assert left.root() != right.root()
    expected = [
        (bit_flipped, offsets[bit_flipped][7], "sound", "corrupt"),
        (truncated, offsets[truncated][-2], "sound", "corrupt"),
        (truncated, offsets[truncated][-1], "sound", "missing"),
        (byte_deleted, offsets[byte_deleted][-2], "sound", "corrupt"),
        (byte_deleted, offsets[byte_deleted][-1], "sound", "shifted"),
        (byte_deleted, offsets[byte_deleted][-1] - 1, "shifted", "sound"),
        *((emptied, offset, "sound", "missing") for offset in offsets[emptied]),
    ]
    report = fixity.locate_corruption(left, right)
    assert_rows(report.select("file", "offset", "left_state", "right_state"), expected)
    with ScratchDirectory(spark, "test") as scratch:
        diff_counts = [
            level.count() for level in fixity.diff_trees(left, right, scratch)
        ]
    assert diff_counts[2] == 4 and diff_counts[4] == len(
        {(row[0], row[1] // 4096) for row in expected}
    )


def test_audit_locates_random_bit_flips_in_any_file_type(
    spark, primary, tmp_path, mounted
):
    rng = random.Random(1)
    compressed = min(primary.iterdir()).read_bytes()
    contents = dict.fromkeys(
        ["a.warc.gz", "_b.warc.gz", "_c/.d/e.warc.gz", "same.warc.gz"], compressed
    )
    contents |= {
        "plain.warc": gzip.decompress(compressed),
        ".index.cdx": rng.randbytes(300_000),
    }
    bit_flips = {
        (name, rng.randrange(len(data))) for name, data in [*contents.items()] * 12
    }
    bit_flips = {(name, pos) for name, pos in bit_flips if name != "same.warc.gz"}
    for name, data in contents.items():
        corrupted = bytes(
            byte ^ 4 * ((name, pos) in bit_flips) for pos, byte in enumerate(data)
        )
        for replica, content in (("left", data), ("right", corrupted)):
            (tmp_path / replica / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / replica / name).write_bytes(content)
    (tmp_path / "right" / "_SUCCESS").touch()

    report = fixity.audit_replicas(
        spark, str(tmp_path / "left"), f"{mounted}/right"
    ).collect()
    states = {(row.file, row.left_state, row.right_state) for row in report}
    assert states >= {
        ("_SUCCESS", "missing", "opaque"),
        ("plain.warc", "sound", "corrupt"),
    }
    flips_per_range = [
        {
            (name, pos)
            for name, pos in bit_flips
            if name == row.file and 0 <= pos - row.offset < row.length
        }
        for row in report
        if row.length
    ]
    assert all(flips_per_range) and set().union(*flips_per_range) == bit_flips
    assert all(row.url for row in report if ".warc" in row.file)


def test_tree_diff_reads_only_partitions_that_differ(spark, primary, tmp_path):
    mirror = shutil.copytree(primary, tmp_path / "mirror")
    (mirror / "extra.txt").write_text("only here")
    trees = [
        build_merkle_tree(spark, replica, tmp_path / f"tree of {replica.name}")
        for replica in (primary, mirror)
    ]
    changed_partition = (
        f"shelf={trees[1].nodes(5).where('readable IS NULL').first().shelf}"
    )
    other_files = [
        file
        for file in tmp_path.glob("*/*/shelf=*/*.parquet")
        if file.parent.name != changed_partition
    ]
    for file in other_files:
        file.write_bytes(b"spoilt")
    assert other_files and collect_sorted_rows(
        fixity.locate_corruption(*trees), "file"
    ) == [("extra.txt",)]


def test_empty_input_produces_no_files_and_empty_audit_report(spark, tmp_path):
    assert warc.write_warc(
        make_df(spark, PAGES_SCHEMA, []), f"{tmp_path}/w", CRAWLED_AT
    ).isEmpty()
    assert fixity.audit_replicas(spark, f"{tmp_path}/w", f"{tmp_path}/w").isEmpty()

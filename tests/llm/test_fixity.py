"""Tests for WARC archives and fixity audits, using synthetic pages and deliberate corruption."""

import gzip
import hashlib
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fjordtally.llm.fixity import audit_replicas, build_merkle_trees
from fjordtally.llm.warc import (
    read_replicas,
    iter_record_ranges,
    stream_records,
    write_archives,
)
from tests.builders import write_files
from tests.llm.corpora import make_text

REPLICAS = ["a", "b", "c"]


def make_warc_record(seed):
    body = make_text(400, seed).encode()
    return (
        b"WARC/1.0\r\ncontent-length: %d\r\nWARC-Type: resource\r\n\r\n%b\r\n\r\n"
        % (
            len(body),
            body,
        )
    )


def flip_bit(data, offset):
    return data[:offset] + bytes([data[offset] ^ 0x40]) + data[offset + 1 :]


def files(spark, rows):
    df = spark.createDataFrame(rows, "replica string, archive string, content binary")
    return df.selectExpr("*", "'extra' AS offset", "'extra' AS digest")


def collect_findings(report_df):
    return {
        (row.archive, row.replica, row.finding, row.offset)
        for row in report_df.collect()
    }


@settings(max_examples=300, database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                make_warc_record(1),
                gzip.compress(make_warc_record(2)),
                make_warc_record(3)[:90],
            ]
        )
        | st.binary()
    )
)
def test_record_ranges_cover_every_byte_exactly_once(parts):
    content = b"".join(parts)
    assert (
        b"".join(content[start:end] for start, end, _ in iter_record_ranges(content))
        == content
    )
    assert (
        b"".join(data for _, data, _ in stream_records(io.BytesIO(content), 999))
        == content
    )


@pytest.mark.parametrize("packed", [bytes, gzip.compress])
def test_windowed_streaming_matches_in_memory_parsing(packed):
    content = flip_bit(
        b"".join(packed(make_warc_record(seed)) for seed in range(40)), 25
    )
    records = stream_records(io.BytesIO(content), window=4000)
    ranges = [
        (offset, offset + len(data), is_valid) for offset, data, is_valid in records
    ]
    assert ranges == list(iter_record_ranges(content))


def test_pages_round_trip_through_archives(spark):
    pages = [
        (1, "http://a.example/", "<p>blå\r\n\r\nWARC/1.1\r\n"),
        (2, None, None),
        (None, "x\r\n", ""),
    ]
    pages += [(i, f"http://b.example/{i}", make_text(i**3, i)) for i in range(3, 50)]
    pages_df = spark.createDataFrame(
        pages + pages[:9], "page_id long, url string, html string"
    )
    bodies = []
    for _, content in write_archives(pages_df, 4, "2025-01-31T00:00:00Z").collect():
        for start, end, is_valid in iter_record_ranges(content):
            assert is_valid
            bodies.append(content[start : end - 4].partition(b"\r\n\r\n")[2].decode())
    assert sorted(bodies) == sorted(html or "" for _, _, html in pages)


@pytest.mark.parametrize("packed", [bytes, gzip.compress])
def test_audit_locates_each_type_of_corruption(spark, packed):
    records = [packed(make_warc_record(seed)) for seed in range(120)]
    offsets = [len(b"".join(records[:i])) for i in range(121)]
    original = b"".join(records)
    copies_by_archive = {
        "sound": [original] * 3,
        "flipped": [
            original,
            flip_bit(original, offsets[70] + 200),
            flip_bit(original, offsets[3] + 25),
        ],
        "cut": [original[: offsets[118] + 9], original, original],
        "longer": [original, original, original + records[0]],
        "lost": [records[0]] * 2,
        "torn": [records[0], flip_bit(records[0], 100), flip_bit(records[0], 200)],
    }
    rows = [
        (replica, name, content)
        for name, copies in copies_by_archive.items()
        for replica, content in zip(REPLICAS, copies)
    ]
    report_df = audit_replicas(build_merkle_trees(files(spark, rows)), REPLICAS)
    expected_failures = {
        ("flipped", "b", "corrupt", offsets[70]),
        ("flipped", "c", "corrupt", offsets[3]),
        ("cut", "a", "corrupt", offsets[118]),
        ("cut", "a", "missing", offsets[119]),
        ("longer", "c", "unexpected", offsets[120]),
        ("lost", "c", "missing", 0),
        *(("torn", replica, "disputed", 0) for replica in REPLICAS),
    }
    intact_copies = {
        (name, replica) for name in copies_by_archive for replica in REPLICAS
    } - {row[:2] for row in expected_failures}
    assert collect_findings(report_df) == expected_failures | {
        (*copy, "intact", None) for copy in intact_copies
    }
    missing_finding = report_df.where("archive = 'lost' AND replica = 'c'").first()
    assert (missing_finding.length, missing_finding.expected_sha256) == (
        offsets[1],
        hashlib.sha256(records[0]).hexdigest(),
    )


def test_audit_skips_leaves_under_matching_nodes(spark):
    levels = build_merkle_trees(
        files(spark, [(replica, "x", make_warc_record(1)) for replica in REPLICAS])
    )
    levels[0] = levels[0].withColumn("digest", levels[0].replica)
    assert collect_findings(audit_replicas(levels, REPLICAS)) == {
        ("x", replica, "intact", None) for replica in REPLICAS
    }


def test_reads_replicas_from_directories(spark, tmp_path):
    file_contents = {
        "2025/x.warc": make_warc_record(1),
        "_y.warc.gz": gzip.compress(make_warc_record(2)),
        "notes.txt": b"?",
    }
    replica_dirs = {
        replica: write_files(tmp_path / replica, file_contents) for replica in REPLICAS
    }
    write_files(tmp_path / "b", {"2025/x.warc": b""})
    report_df = audit_replicas(
        build_merkle_trees(read_replicas(spark, replica_dirs)), REPLICAS
    )
    assert report_df.count() == 6
    assert collect_findings(report_df.where("finding != 'intact'")) == {
        ("2025/x.warc", "b", "corrupt", 0)
    }


def test_handles_edge_case_rows(spark):
    rows = [
        ("a", "void", None),
        ("b", "void", b""),
        ("c", "void", b""),
        (None, "x", b"?"),
        ("a", None, b"?"),
    ]
    rows += [(replica, "x", make_warc_record(1)) for replica in "aabc"] + [
        ("c", "x", make_warc_record(2)),
        ("z", "y", b"?"),
    ]
    assert collect_findings(
        audit_replicas(build_merkle_trees(files(spark, rows)), REPLICAS)
    ) == {
        *(("void", replica, "intact", None) for replica in REPLICAS),
        ("x", "a", "intact", None),
        ("x", "b", "intact", None),
        ("x", "c", "corrupt", 0),
    }


def test_handles_empty_table(spark):
    assert (
        audit_replicas(build_merkle_trees(files(spark, [])), REPLICAS).collect() == []
    )

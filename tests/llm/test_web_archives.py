import base64
import gzip
import hashlib
import random

import pytest

from tests.llm.support import collect_by_key
from tillwatch.llm.archive_formats import opened, read_arc
from tillwatch.llm.web_archives import convert_arc, read_warc_records

# All archives in this file, including the corrupt ones, are synthetic test data.
HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
HEADER_LIKE_PAYLOAD = b"\xff\x00\nhttp://not.example/ 192.0.2.1 20010101000000 text/html 3\r\n\r\nWARC/1.1\r\n"
LARGE_PAYLOAD = bytes(range(256)) * 10_000


def make_arc_record(version, url, date, block, missing=0):
    v2_fields = "200 - - 0 old.arc " if version == 2 else ""
    header = f"{url} 192.0.2.1 {date} text/html {v2_fields}{len(block) + missing}\n"
    return header.encode() + block + b"\n"


def make_filedesc_record(version):
    return make_arc_record(
        version, "filedesc://old.arc", "19960923142103", b"%d 0 test\nURL\n" % version
    )


def test_arc_v1_and_v2_convert_to_readable_warc(spark, tmp_path):
    source = tmp_path / "old arcs"
    target = tmp_path / "warc"
    (source / "more").mkdir(parents=True)
    v1_records = [
        make_filedesc_record(1),
        make_arc_record(
            1,
            "http://a.example/a b",
            "19990102030405",
            HTTP_HEADERS + HEADER_LIKE_PAYLOAD,
        ),
        b"damaged\nlines\n",
        make_arc_record(1, "ftp://a.example/file", "199901020304", LARGE_PAYLOAD),
        make_arc_record(1, "http://a.example/empty", "20000101000000", HTTP_HEADERS),
        make_arc_record(
            1,
            "http://a.example/cut",
            "20000101000000",
            HTTP_HEADERS + b"cut",
            missing=10**15,
        ),
    ]
    v2_records = [
        make_filedesc_record(2),
        make_arc_record(
            2,
            "http://b.example/copy",
            "20050101000000",
            HTTP_HEADERS + HEADER_LIKE_PAYLOAD,
        ),
        make_arc_record(2, "http://b.example/empty", "19970101000000", HTTP_HEADERS),
    ]
    (source / "one.arc").write_bytes(b"".join(v1_records))
    truncated_member = b"\x1f\x8b\x08"
    (source / "more" / "two.arc.gz").write_bytes(
        b"".join(map(gzip.compress, v2_records)) + truncated_member
    )

    report = collect_by_key("file", convert_arc(spark, str(source), str(target)))
    counts = {name: tuple(row)[1:] for name, row in report.items()}
    assert counts == {"one.arc": (5, 1, 1, 1), "more/two.arc.gz": (3, 1, 0, 1)}

    records = collect_by_key(
        "record_id", read_warc_records(spark, str(target))
    ).values()
    pages = {
        row.url.partition("//")[2]: row
        for row in records
        if row.record_type != "warcinfo"
    }
    assert all(row.intact for row in records)
    assert {url: (row.record_type, row.payload) for url, row in pages.items()} == {
        "a.example/a%20b": ("response", HEADER_LIKE_PAYLOAD),
        "a.example/file": ("resource", LARGE_PAYLOAD),
        "a.example/empty": ("revisit", b""),
        "a.example/cut": ("response", b"cut\n"),
        "b.example/copy": ("revisit", b""),
        "b.example/empty": ("response", b""),
    }
    original = pages["a.example/a%20b"]
    duplicate = pages["b.example/copy"]
    assert (duplicate.refers_to, original.date) == (
        original.record_id,
        "1999-01-02T03:04:05Z",
    )
    assert (
        duplicate.payload_digest
        == "sha1:"
        + base64.b32encode(hashlib.sha1(HEADER_LIKE_PAYLOAD).digest()).decode()
    )

    first_run_output = {path: path.read_bytes() for path in target.rglob("*.gz")}
    convert_arc(spark, str(source), str(target))
    assert {
        path: path.read_bytes() for path in target.rglob("*.gz")
    } == first_run_output


@pytest.mark.parametrize("place", [0, 12, 5_000, 60_000, -6])
def test_corrupt_gzip_member_does_not_affect_other_records(tmp_path, place):
    blocks = [b"first", random.Random(0).randbytes(100_000), b"", LARGE_PAYLOAD]
    members = [
        gzip.compress(make_arc_record(1, "ftp://a.example/", "20000101000000", b))
        for b in blocks
    ]
    members[1] = bytearray(members[1])
    members[1][place] ^= 0xFF
    (tmp_path / "damaged.arc.gz").write_bytes(b"".join(members))
    with opened(str(tmp_path / "damaged.arc.gz")) as stream:
        assert [record and record.block for record in read_arc(stream)] == [
            b"first",
            None,
            b"",
            LARGE_PAYLOAD,
        ]


def test_gzip_members_of_any_size_and_padding_read_as_one_stream(tmp_path):
    rng = random.Random(0)
    contents = [
        LARGE_PAYLOAD,
        b"",
        *(rng.randbytes(rng.randrange(40_000)) for _ in range(200)),
    ]
    padded_members = (
        gzip.compress(content) + bytes(rng.choice([0, 1, 50_000]))
        for content in contents
    )
    (tmp_path / "padded.gz").write_bytes(b"".join(padded_members))
    with opened(str(tmp_path / "padded.gz")) as stream:
        assert stream.read() == b"".join(contents)


def test_empty_directory_returns_no_rows(spark, tmp_path, at):
    (tmp_path / "arc").mkdir()
    assert convert_arc(spark, at("arc"), at("warc")).isEmpty()
    assert read_warc_records(spark, at("warc")).isEmpty()

"""Round-trip tests for ARC to WARC conversion on hand-built files. All captures are synthetic."""

import gzip
import io
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyshire.llm.archive_formats import read_arc_records, read_warc_records
from tallyshire.llm.web_archives import (
    list_archive_files,
    convert_arc_files,
    read_warc_files,
)
from tests.llm.corpora import with_conflicting_columns
from tests.support.compare import assert_rows, collect_rows
from tests.support.files import write_landing_files

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
EMPTY_DIGEST = "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def make_arc_records(version: int, *captures: tuple[str, str, bytes]) -> list[bytes]:
    """Build an ARC version block followed by one record per (url, date, content) capture."""
    v2_fields = " 200 - - 0 a.arc" if version == 2 else ""
    version_block = (
        "filedesc://a.arc",
        "19960923142103",
        b"%d 0 Test\nURL IP-address ...\n" % version,
    )
    return [
        f"{url} 192.0.2.1 {date} text/plain{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
        for url, date, content in (version_block, *captures)
    ]


def parse_arc(*parts: bytes) -> list:
    return list(read_arc_records(io.BytesIO(b"".join(parts)), "a.arc"))


@pytest.mark.parametrize("version", [1, 2])
def test_parses_both_arc_versions_with_record_headers_in_payload(version):
    header_like_payload = b"\xff\r\n\r\nWARC/1.1\r\n" + b"".join(
        make_arc_records(version)
    )
    captures = [
        ("http://x.example/a b/é", "19961104142103", HTTP_HEADERS + header_like_payload)
    ]
    captures.append(("dns:x", "20000229", b""))
    warcinfo, response, dns_record = records = parse_arc(
        *make_arc_records(version, *captures)
    )

    assert [fields["WARC-Type"] for fields, *_ in records] == [
        "warcinfo",
        "response",
        "resource",
    ]
    assert response[1:] == (
        HTTP_HEADERS,
        header_like_payload,
    ) and warcinfo.payload.startswith(b"%d 0" % version)
    assert response.fields["WARC-Target-URI"] == "http://x.example/a%20b/%C3%A9"
    assert response.fields["WARC-Date"] == "1996-11-04T14:21:03Z"
    assert response.fields["WARC-IP-Address"] == "192.0.2.1"
    assert dns_record.fields["WARC-Date"] == "2000-02-29T00:00:00Z"
    assert dns_record.fields["WARC-Payload-Digest"] == EMPTY_DIGEST
    assert records == parse_arc(*make_arc_records(version, *captures))

    warc_stream = io.BytesIO(b"".join(record.serialised() for record in records))
    assert [record[1:] for record in read_warc_records(warc_stream)] == [
        record[1:] for record in records
    ]


def test_reports_corrupt_records_and_resumes_reading():
    version_block, record = make_arc_records(1, ("ftp://x", "20010101", b"content"))
    corrupt_bytes = b"not a header\nftp://x 1.1.1.1 20011340 text/plain 0\n"
    _, header_error, valid_record, truncation_error = parse_arc(
        version_block, corrupt_bytes, record, record[:-4]
    )
    assert header_error == f"no record header at byte {len(version_block)}"
    assert valid_record.payload == b"content" and truncation_error.endswith(
        "is cut short"
    )
    assert parse_arc(*make_arc_records(3)) == ["unknown ARC version at byte 0"]
    with pytest.raises(ValueError, match="cut short"):
        list(read_warc_records(io.BytesIO(valid_record.serialised()[:-6])))


@pytest.fixture
def files(spark, tmp_path):
    def make_capture(host, year, body):
        return f"http://{host}", f"{year}0101", HTTP_HEADERS + body

    v1_records = make_arc_records(
        1,
        make_capture("a", 2003, b"same"),
        make_capture("b", 2002, b""),
        make_capture("big", 2002, b"x" * 2**24),
    )
    v2_records = make_arc_records(
        2,
        make_capture("c", 2001, b"same"),
        make_capture("d", 2004, b""),
        make_capture("d", 2004, b""),
    )
    gzipped = b"".join(map(gzip.compress, v2_records))
    contents = {
        "1/é f.arc": b"".join(v1_records),
        "2/é f.arc.gz": gzipped + gzipped[:20],
        "x.txt": b"x",
    }
    files_df = list_archive_files(
        spark, write_landing_files(tmp_path / "in box", contents), "arc"
    )
    return with_conflicting_columns(
        files_df.union(files_df).union(spark.sql("SELECT string(NULL)"))
    )


def test_duplicate_payloads_become_revisits_of_earliest_capture(spark, files, tmp_path):
    converted_df = convert_arc_files(files, f"{tmp_path}/out put")
    assert_rows(
        converted_df.select("records", "revisits", F.size("damage")),
        [(4, 1, 0), (4, 2, 1)],
    )
    assert len(list(Path(tmp_path, "out put").iterdir())) == 2

    records = read_warc_files(
        list_archive_files(spark, f"{tmp_path}/out put", "warc")
    ).collect()
    url_by_id = {record.record_id: record.url for record in records}
    assert len(url_by_id) == 8 and all(record.intact for record in records)
    pages = [record for record in records if record.url]
    assert sorted(
        (p.url, p.record_type, len(p.payload), url_by_id.get(p.refers_to))
        for p in pages
    ) == [
        ("http://a", "revisit", 0, "http://c"),
        ("http://b", "response", 0, None),
        ("http://big", "response", 2**24, None),
        ("http://c", "response", 4, None),
        *[("http://d", "revisit", 0, "http://b")] * 2,
    ]
    with pytest.raises(FileExistsError):
        convert_arc_files(files, f"{tmp_path}/out put")


@pytest.mark.parametrize(("least", "revisits"), [(1, [("http://c",)]), (None, [])])
def test_deduplication_min_size_and_precedence_are_configurable(
    files, tmp_path, least, revisits
):
    records_df = read_warc_files(
        convert_arc_files(files, f"{tmp_path}/out", least, F.col("url"))
    )
    assert collect_rows(records_df.filter("record_type = 'revisit'"), "url") == revisits


def test_empty_input_returns_no_records(files, tmp_path):
    assert_rows(
        read_warc_files(convert_arc_files(files.limit(0), f"{tmp_path}/out")), []
    )

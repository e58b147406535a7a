"""Streaming record readers for ARC (versions 1 and 2) and WARC 1.1 (ISO 28500) files."""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# Record header fields by ARC version.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "content_type", "length"),
    b"2": (
        "url",
        "ip",
        "date",
        "content_type",
        "result_code",
        "checksum",
        "location",
        "offset",
        "file_name",
        "length",
    ),
}
HTTP_RESPONSE = "application/http;msgtype=response"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_MAX_LINE = 2**20
_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n")
_PRINTABLE = bytes(range(0x21, 0x7F))


class Record(NamedTuple):
    """A WARC record: header fields, HTTP status line and headers (if any), and payload."""

    fields: dict[str, str]
    http_head: bytes
    payload: bytes

    def as_revisit(self, record_id: str, url: str, date: str) -> "Record":
        """Return a revisit record that omits the payload and refers to the given original."""
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": record_id,
            "WARC-Refers-To-Target-URI": url,
            "WARC-Refers-To-Date": date,
        }
        return Record(self.fields | revisit_fields, self.http_head, b"")

    def serialised(self) -> bytes:
        """Serialise the record to WARC format, adding the block length and digest."""
        block = self.http_head + self.payload
        fields = self.fields | {
            "WARC-Block-Digest": digest(block),
            "Content-Length": len(block),
        }
        header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
        return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def digest(data: bytes) -> str:
    """Return the SHA-1 digest in WARC format (``sha1:<base32>``)."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def read_arc_records(stream: BinaryIO, file_name: str) -> Iterator[Record | str]:
    """Yield each ARC record as a WARC record, and an error message for each corrupt section.

    The leading ``filedesc`` record declares the version and becomes a ``warcinfo`` record. Content
    is read by its declared length, without being inspected. After a corrupt section, parsing
    resumes at the next valid header line.
    """
    field_names = ARC_FIELDS[b"1"]
    offset = 0
    in_corrupt_section = False
    while line := stream.readline(_MAX_LINE):
        start, offset = offset, offset + len(line)
        if line.isspace():
            continue
        is_filedesc = line.startswith(b"filedesc://")
        layouts = reversed(ARC_FIELDS.values()) if is_filedesc else [field_names]
        header = next(
            filter(None, (_parse_arc_header(line, layout) for layout in layouts)), None
        )
        if header is None:
            if not in_corrupt_section:
                yield f"no record header at byte {start}"
            in_corrupt_section = True
            continue
        content = _read(stream, int(header["length"]))
        in_corrupt_section = False
        offset += len(content)
        if len(content) < int(header["length"]):
            yield f"the record at byte {start} is cut short"
            return
        if is_filedesc and (field_names := ARC_FIELDS.get(content[:2].strip())) is None:
            yield f"unknown ARC version at byte {start}"
            return
        yield _to_warc_record(header, content, f"{file_name}#{start}")


def read_warc_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield WARC records with lowercased field names. Raise an error on invalid framing."""
    while line := stream.readline(_MAX_LINE):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, not {line[:40]!r}")
        fields = {}
        while line := stream.readline(_MAX_LINE).strip():
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        block = _read(stream, int(fields["content-length"]))
        if len(block) < int(fields["content-length"]):
            raise ValueError(f"record {fields.get('warc-record-id')} is cut short")
        is_http = fields.get("content-type", "").startswith("application/http")
        yield Record(fields, *(_split_http(block) if is_http else (b"", block)))


def _parse_arc_header(
    line: bytes, field_names: tuple[str, ...]
) -> dict[str, str] | None:
    """Parse a header line, or return None if invalid. Split from the right: URLs may have spaces."""
    values = line.rstrip(b"\r\n").rsplit(b" ", len(field_names) - 1)
    header = dict(zip(field_names, (quote(value, _PRINTABLE) for value in values)))
    if len(values) < len(field_names) or not re.fullmatch(
        r"\d{1,18}", header["length"]
    ):
        return None
    if not re.fullmatch(r"\d{8}(\d\d){0,3}", header["date"]):
        return None
    try:
        timestamp = datetime.fromisoformat(
            f"{header['date'][:8]}T{header['date'][8:]:0<6}"
        )
    except ValueError:
        return None
    return header | {"date": f"{timestamp.isoformat()}Z"}


def _to_warc_record(
    header: dict[str, str], content: bytes, source_location: str
) -> Record:
    is_http = header["url"].lower().startswith("http") and content.startswith(b"HTTP/")
    http_head, payload = _split_http(content) if is_http else (b"", content)
    payload_digest = digest(payload)
    # Derive the id from the record's location and content so that conversion is deterministic.
    record_id = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{source_location} {header['url']} {payload_digest}"
    )
    fields = {"WARC-Record-ID": f"<{record_id.urn}>", "WARC-Date": header["date"]}
    if header["url"].startswith("filedesc://"):
        fields = {"WARC-Type": "warcinfo", **fields, "Content-Type": "text/plain"}
        return Record(fields, b"", content)
    fields |= {
        "WARC-Target-URI": header["url"],
        "WARC-Payload-Digest": payload_digest,
        "Content-Type": HTTP_RESPONSE if is_http else header["content_type"],
    }
    if header["ip"] not in ("-", "0.0.0.0"):
        fields["WARC-IP-Address"] = header["ip"]
    return Record(
        {"WARC-Type": "response" if is_http else "resource"} | fields,
        http_head,
        payload,
    )


def _split_http(message: bytes) -> tuple[bytes, bytes]:
    header_end = (
        match.end() if (match := _HTTP_HEAD_END.search(message)) else len(message)
    )
    return message[:header_end], message[header_end:]


def _read(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length cannot over-allocate memory."""
    chunks = []
    while length and (chunk := stream.read(min(length, 2**24))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)

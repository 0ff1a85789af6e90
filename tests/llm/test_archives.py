"""Archives as a plain reader sees them, and the records of real pages against plain Python."""

import base64
import hashlib
import random
import re
import zlib
from pathlib import Path

from epitally.llm import warc


def members(data: bytes) -> list[bytes]:
    """The content of each gzip member."""
    out = []
    while data:
        unpacker = zlib.decompressobj(wbits=31)
        out.append(unpacker.decompress(data))
        assert unpacker.eof
        data = unpacker.unused_data
    return out


def test_each_member_is_a_standard_record(spark, scratch):
    noise = random.Random(1).randbytes(150_000).hex()
    html = {1: noise, 2: "é", 3: None, 4: noise, 5: "last"}
    warc.write_archives(spark.createDataFrame([(i, f"u{i}", h) for i, h in html.items()], "page_id long, url string, html string"), scratch)
    records = [record for file in Path(scratch).glob("*.warc.gz") for record in members(file.read_bytes())]
    assert len(records) == len(html)
    for record in records:
        head, _, rest = record.partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert version == "WARC/1.1" and re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", fields["WARC-Date"])
        page = int(fields["WARC-Record-ID"][len("<urn:page:"):-1])
        payload = b"" if fields["WARC-Type"] == "revisit" else (html[page] or "").encode()
        assert int(fields["Content-Length"]) == len(payload) and rest == payload + b"\r\n\r\n"
    # Long payloads are passed over and the records behind them still found.
    heads = warc.read_archives(spark, scratch, with_payload=False).collect()
    assert {row["record_id"]: row["payload_bytes"] for row in heads} == {f"<urn:page:{i}>": len((h or "").encode()) for i, h in html.items()}
    last = warc.read_archives(spark, scratch).where("record_id = '<urn:page:5>'").collect()
    assert [bytes(row["payload"]) for row in last] == [b"last"]


def test_pages_by_brute_force(spark, small_dir):
    payloads = {row["page_id"]: (row["html"] or "").encode() for row in spark.read.parquet(f"{small_dir}/pages.parquet").collect()}
    owner = {payload: max(page for page, other in payloads.items() if other == payload) for payload in set(payloads.values())}
    expected = set()
    for page, payload in payloads.items():
        first = owner[payload]
        kind = ("response", None) if first == page else ("revisit", first)
        expected.add((page, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), *kind))
    assert {tuple(row) for row in warc.archived_pages(spark, small_dir).collect()} == expected

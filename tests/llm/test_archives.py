"""Tests for ARC conversion and WARC reading. All archives, including the corrupt ones, are synthetic."""

import gzip
import hashlib
import io
import os

import pytest

from playmart.llm.arc_conversion import convert_arcs, read_arc
from playmart.llm.warc_reader import read_warc, read_warc_records, resolve_revisits

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"


def record(
    url: str, block: bytes, version: int = 1, date: str = "19961104142103"
) -> bytes:
    v2_fields = " 200 - - 0 crawl.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} text/html{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def build_arc_file(version: int, *records: bytes) -> bytes:
    return record(
        "filedesc://crawl.arc", f"{version} 0 Test\nURL IP-address\n".encode(), version
    ) + b"".join(records)


@pytest.mark.parametrize("version", [1, 2])
def test_declared_length_determines_record_boundaries(version):
    nested_record = record("http://inner.example/", b"looks like a record", version)
    data = build_arc_file(
        version,
        record("http://a.example/x y", HTTP_HEADER + nested_record, version),
        record("dns:a.example", b"", version, "199611041421"),
    )
    records = list(read_arc(io.BytesIO(data)))
    assert [(rec.version, rec.record_type, rec.problem) for rec in records] == [
        (version, record_type, None)
        for record_type in ("warcinfo", "response", "response")
    ]
    assert (records[1].url, records[1].block, records[2].date) == (
        "http://a.example/x%20y",
        HTTP_HEADER + nested_record,
        "1996-11-04T14:21:00Z",
    )
    assert data[records[2].offset :].startswith(b"dns:")


def test_reports_corrupt_records_and_continues_reading():
    data = build_arc_file(
        1,
        b"noise\nmore noise\n",
        record("http://a.example/", b"x", date="19961399000000"),
        b"http://b.example/ - 19961104 text/html 99999999999\ncut",
    )
    assert [rec.problem for rec in read_arc(io.BytesIO(data))] == [
        None,
        "not a header line",
        "impossible date",
        "truncated",
    ]
    truncated_gzip = gzip.GzipFile(
        fileobj=io.BytesIO(
            gzip.compress(
                build_arc_file(1, record("http://a.example/", os.urandom(99_999)))
            )[:-999]
        )
    )
    assert list(read_arc(truncated_gzip))[-1].problem == "damaged compression"


def test_round_trip_with_revisits_across_files_and_versions(spark, tmp_path):
    large = bytes(range(250)) * 4
    small = b"s" * 999
    huge = b"\0" * 17_000_000
    arc_dir = tmp_path / "arc"
    warc_dir = tmp_path / "warc"
    (arc_dir / "deep").mkdir(parents=True)
    payloads = {
        "old": large,
        "new": large,
        "small1": small,
        "small2": small,
        "empty": b"",
        "huge": huge,
        "ftp": b"raw\n\nbytes",
    }
    v1_records = [
        record(f"http://{name}.example/", HTTP_HEADER + payloads[name])
        for name in ("old", "old", "small1", "empty")
    ]
    (arc_dir / "one.arc").write_bytes(
        build_arc_file(
            1, *v1_records, b"noise\n", record("ftp://ftp.example/", payloads["ftp"])
        )
    )
    v2_records = [
        record(
            f"http://{name}.example/", HTTP_HEADER + payloads[name], 2, "20010203040506"
        )
        for name in ("new", "small2", "huge")
    ]
    (arc_dir / "deep" / "two.arc.gz").write_bytes(
        b"".join(map(gzip.compress, [build_arc_file(2), *v2_records]))
    )

    index_df = convert_arcs(spark, str(arc_dir), str(warc_dir))
    assert [
        row.problem for row in index_df.filter("problem IS NOT NULL").collect()
    ] == ["not a header line"]
    rows = (
        read_warc_records(spark, str(warc_dir))
        .filter("record_type <> 'warcinfo'")
        .collect()
    )
    assert len({row.record_id for row in rows}) == len(rows) == 8
    named_rows = [(row.url.split("//")[1].split(".")[0], row) for row in rows]
    for name, row in named_rows:
        assert row.declared_digest == "sha1:" + hashlib.sha1(payloads[name]).hexdigest()
        assert row.record_type == {"old": "revisit", "ftp": "resource"}.get(
            name, "response"
        )
        assert (bytes(row.payload), row.refers_to) == (
            (b"", dict(named_rows)["new"].record_id)
            if name == "old"
            else (payloads[name], None)
        )

    warc_headers = [
        fields
        for path in warc_dir.glob("*.warc.gz")
        for fields, _ in read_warc(io.BytesIO(gzip.decompress(path.read_bytes())))
    ]
    assert len(warc_headers) == 10 and {
        fields["warc-date"] for fields in warc_headers
    } == {"1996-11-04T14:21:03Z", "2001-02-03T04:05:06Z"}


@pytest.mark.parametrize("version", [1, 2])
def test_parses_long_header_with_content_type_parameters(version):
    url = "data:," + "x" * 3_000_000
    content_type = "text/html; charset=utf-8"
    data = build_arc_file(version) + record(url, HTTP_HEADER, version).replace(
        b"text/html", content_type.encode(), 1
    )
    _, parsed = read_arc(io.BytesIO(data))
    assert (parsed.url, parsed.content_type, parsed.block) == (
        url,
        content_type,
        HTTP_HEADER,
    )
    assert (parsed.version, parsed.problem) == (version, None)


def test_converts_hidden_files_and_resolves_revisit_payloads(
    spark, configure, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    names = ["a.arc", "_b.arc", "_late/.c.arc"]
    payload = b"p" * 2_000
    (tmp_path / "arc" / "_late").mkdir(parents=True)
    for name in names:
        (tmp_path / "arc" / name).write_bytes(
            record(f"http://a.example/{name}", HTTP_HEADER + payload)
        )
    convert_arcs(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    rows = resolve_revisits(read_warc_records(spark, str(tmp_path / "warc"))).collect()
    assert sorted(row.url for row in rows) == sorted(
        f"http://a.example/{name}" for name in names
    )
    assert sorted(len(row.payload) for row in rows) == [0, 0, 2_000]
    assert {bytes(row.original.payload) for row in rows} == {payload}


def test_empty_input_returns_no_rows(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    assert (
        convert_arcs(spark, str(tmp_path / "arc"), str(tmp_path / "warc")).collect()
        == []
    )
    assert read_warc_records(spark, str(tmp_path / "warc")).collect() == []


@pytest.mark.parametrize(
    "data",
    [b"<html>", b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort", b"WARC/1.1\r\n\r\n"],
)
def test_rejects_malformed_warc(data):
    with pytest.raises(ValueError):
        list(read_warc(io.BytesIO(data)))

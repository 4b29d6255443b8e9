"""Archives written and read back, with payloads that look like archives themselves."""

import base64
import hashlib

import pytest

from tablescope.llm import warc

# Made up: a payload that holds whole archive records, and one that starts a record it never ends.
INNER = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
BROKEN = "é" + INNER + "WARC/1.0\r\nContent-Length: 999999\r\n\r\n"
PAYLOADS = [None, "", "a" * 70, INNER * 3, BROKEN, "same"]


@pytest.mark.parametrize("range_bytes", [1 << 26, 600])
def test_round_trip(spark, tmp_path, range_bytes):
    pages = [(i, f"http://x/{i}" if i % 7 else None, PAYLOADS[i % 6]) for i in range(30)] + [(99, "u\r\nv", "x\r\n\r\n")]
    warc.write_pages(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), f"{tmp_path}/w")
    largest = {html or "": max(i for i, _, h in pages if (h or "") == (html or "")) for _, _, html in pages}
    got = {r.record_id: r for r in warc.read_archives(spark, f"{tmp_path}/w", range_bytes).collect()}
    assert len(got) == len(pages)
    for i, url, html in pages:
        row, payload = got[f"<urn:page:{i}>"], (html or "").encode()
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.target_uri == (url and url.replace("\r\n", ""))
        if i == largest[html or ""]:
            assert (row.type, row.refers_to, bytes(row.payload)) == ("response", None, payload)
        else:
            assert (row.type, row.refers_to) == ("revisit", f"<urn:page:{largest[html or '']}>")


def test_small_payloads_missing_ids_and_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (None, "u", "abc"), (None, "u", "abc"), (3, "u", "abc")],
                                  "page_id long, url string, html string")
    warc.write_pages(pages, f"{tmp_path}/a", min_revisit_bytes=3)
    kinds = sorted((r.record_id, r.type) for r in warc.read_archives(spark, f"{tmp_path}/a").collect())
    assert kinds == [("<urn:page:1>", "response"), ("<urn:page:2>", "response"), ("<urn:page:3>", "response"),
                     ("<urn:page:>", "revisit"), ("<urn:page:>", "revisit")]
    warc.write_pages(pages.limit(0), f"{tmp_path}/b")
    assert warc.read_archives(spark, f"{tmp_path}/b").count() == 0


def test_header_lines_of_any_length(spark, tmp_path):
    pages = [(i, "http://x/" + "y" * (3_000_000 if i == 2 else 5), f"page {i}") for i in range(8)]
    warc.write_pages(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), f"{tmp_path}/w")
    got = warc.read_archives(spark, f"{tmp_path}/w", 1 << 20).collect()
    assert sorted((r.record_id, r.target_uri) for r in got) == [(f"<urn:page:{i}>", url) for i, url, _ in pages]

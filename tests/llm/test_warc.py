"""Archives written by the library, read back and read as plain WARC."""

import glob
import gzip
import os
import tempfile

import pytest

from dialnet.llm import warc as W

# Made-up pages: payloads that look like records, copies, nulls and a repeated row.
TRAP = "a\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\nb\r\n\r\n"
PAGES = [(5, "http://a.example/x?y=1", "<p>é</p>"), (3, "http://a.example/", "<p>é</p>"), (7, None, None), (8, "http://b.example\r\nX: y", ""),
         (9, "c", TRAP), (10, "d", "long " * 100_000), (11, "e", "twice"), (11, "e", "twice")]


@pytest.fixture(scope="module")
def archive(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="warc-test-"), "archive")
    W.write_captures(spark.createDataFrame(PAGES, "page_id long, url string, html string"), path)
    return path


def test_captures_hold_all_three_records(spark, archive):
    rows = W.assemble_captures(W.read_records(spark, archive)).collect()
    assert len(rows) == len(PAGES)
    assert all(r["request"]["concurrent_to"] == r["response"]["record_id"] == r["metadata"]["concurrent_to"] == r["capture_id"] for r in rows)
    payloads = sorted(bytes(r["response"]["payload"]).decode() for r in rows if r["response"]["type"] == "response")
    assert payloads == sorted(["<p>é</p>", "", TRAP, "long " * 100_000, "twice", "twice"])
    assert all(r["response"]["payload_digest"] == W.payload_digest(bytes(r["response"]["payload"])) for r in rows if r["response"]["payload"] is not None)


def test_revisits_name_the_smallest_page(spark, archive):
    rows = W.assemble_captures(W.read_records(spark, archive, with_payload=False)).select("response.type", W._field("page-id"), W._field("first-page-id")).collect()
    assert {tuple(r) for r in rows if r[0] == "revisit"} == {("revisit", 5, 3), ("revisit", 8, 7)}


def test_files_are_plain_archives(archive):
    types = []
    for name in glob.glob(f"{archive}/part-*"):
        with gzip.open(name) as f:
            types += [h["warc-type"] for h, _ in W.parse_archive(f)]
    assert sorted(types) == ["metadata"] * 8 + ["request"] * 8 + ["response"] * 6 + ["revisit"] * 2


def test_small_payloads_can_all_be_stored(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="warc-test-"), "archive")
    W.write_captures(spark.createDataFrame(PAGES[:4], "page_id long, url string, html string"), path, min_revisit_bytes=100)
    assert W.read_records(spark, path).where("type = 'revisit'").count() == 0


def test_no_pages(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="warc-test-"), "archive")
    W.write_captures(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert W.assemble_captures(W.read_records(spark, path)).count() == 0

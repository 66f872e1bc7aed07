import base64
import gzip
import hashlib

import pytest

from hopwatch.llm.warc import build_record, gzip_member, read_archives, read_records, write_archives


def test_round_trip(spark, tmp_path):
    texts = ["<p>é</p>", None, "", "x" * 300_000, "<p>é</p>", "<p>é</p>", "line\r\n\r\nline\0end"]
    pages = spark.createDataFrame([(k, f"http://host/{k} a", t) for k, t in enumerate(texts)] + [(9, None, "last")],
                                  "page_id long, url string, html string")
    path = str(tmp_path / "archives")
    write_archives(pages.repartition(2), path)
    rows = {r["record_id"]: r for r in read_archives(spark, path, keep_payload=True).collect()}
    assert len(rows) == 8 and all(r["intact"] for r in rows.values())
    for k, text in enumerate(texts):
        payload, row = (text or "").encode(), rows[str(k)]
        assert row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        first = next(j for j, t in enumerate(texts) if (t or "") == (text or ""))
        assert row["refers_to"] == (None if first == k else str(first))
        assert row["payload"] == (payload if first == k else None)
    # Any gzip tool reads the archives, one member after the other.
    whole = b"".join(gzip.decompress(f.read_bytes()) for f in (tmp_path / "archives").glob("part-*"))
    assert whole.count(b"WARC/1.1\r\n") == 8


def test_only_long_payloads_are_revisited(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcd"), (4, "u", "abcd")],
                                  "page_id long, url string, html string")
    write_archives(pages, str(tmp_path / "a"), revisit_bytes=3)
    kinds = {r["record_id"]: r["record_type"] for r in read_archives(spark, str(tmp_path / "a")).collect()}
    assert kinds == {"1": "response", "2": "response", "3": "response", "4": "revisit"}


def test_a_record_over_16_mib(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "a" * (17 << 20)), (2, "u", "b")], "page_id long, url string, html string")
    write_archives(pages.coalesce(1), str(tmp_path / "a"))
    assert {r["payload_bytes"] for r in read_archives(spark, str(tmp_path / "a")).collect()} == {17 << 20, 1}


def test_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "a"))
    assert read_archives(spark, str(tmp_path / "a")).count() == 0


def test_damage_is_noticed():
    digest = base64.b32encode(hashlib.sha1(b"text").digest()).decode()
    record = build_record("1", "u", b"text", digest, None, "2026-01-01T00:00:00Z")
    assert next(read_records(gzip_member(record)))["intact"]
    assert not next(read_records(gzip_member(record.replace(b"text\r\n\r\n", b"tExt\r\n\r\n"))))["intact"]
    with pytest.raises(ValueError, match="Content-Length"):
        list(read_records(gzip_member(record[:-6])))
    with pytest.raises(ValueError, match="ends within"):
        list(read_records(gzip_member(record)[:-9]))

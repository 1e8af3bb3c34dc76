import base64
import hashlib

import pytest

from pricetrail.llm.warc import decode_archive, decode_record, encode_archive, encode_record, page_archives, read_archives, write_archives


def digest(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def test_pages_come_back_from_the_archives(spark, tmp_path):
    html = {i: f"<p>page {i} {'word ' * (i % 50)}</p>" for i in range(400)} | {400: None, 401: "", 402: "<p>é</p>", 403: "<p>é</p>", 404: "a\r\n\r\nb"}
    rows = [(i, None if i % 7 == 0 else f"http://example.org/{i}\nx", text) for i, text in html.items()]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.page_id: r for r in page_archives(spark, str(tmp_path), str(tmp_path / "out")).collect()}
    assert sorted(found) == sorted(html)
    for page_id, text in html.items():
        last = max(i for i, other in html.items() if (other or "") == (text or ""))
        r = found[page_id]
        assert (r.payload_bytes, r.payload_digest, r.problem) == (len((text or "").encode()), digest(text or ""), None)
        assert (r.record_type, r.refers_to) == (("response", None) if page_id == last else ("revisit", last))
    kept = read_archives(spark, str(tmp_path / "out")).where("record_type = 'response'").collect()
    assert {bytes(r.payload).decode() for r in kept} == {text or "" for text in html.values()}


def test_an_archive_holds_a_dictionary_and_a_frame_per_record():
    records = [encode_record(f"urn:page:{i}", "http://example.org", b"<p>some words</p>" * i, None, "2024-01-01T00:00:00Z") for i in range(300)]
    frames = list(encode_archive(iter(records)))
    assert len(frames) == 301 and frames[0][:4] == b"\x5d\x2a\x4d\x18"
    assert list(decode_archive(b"".join(frames), block=100)) == records
    assert list(decode_archive(b"")) == []
    with pytest.raises(ValueError):
        list(decode_archive(b"".join(frames)[:-3]))


def test_invalid_records_are_reported(spark, tmp_path):
    good = encode_record("urn:page:1", None, b"abc", None, "2024-01-01T00:00:00Z")
    assert decode_record(good)["payload"] == b"abc"
    for bad in (good[:-1], good.replace(b"abc", b"abd"), good.replace(b"WARC-Date", b"Other"), b"nothing"):
        with pytest.raises(ValueError):
            decode_record(bad)
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.warc.zst").write_bytes(b"".join(encode_archive(iter([good, good[:-1]]))) + b"broken frame")
    rows = read_archives(spark, str(tmp_path / "in")).collect()
    assert [r.problem is None for r in rows] == [True, False, False]


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "record_id string, uri string, payload string, refers_to string, page_id long")
    write_archives(pages, str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).count() == 0

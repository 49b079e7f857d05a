"""Archives read back against the pages that went in."""

import base64
import hashlib
import io
from pathlib import Path

import pytest
import zstandard

from eventlake.llm.warc import archived_pages, read_archives, records_of, write_archives

PAGES = "page_id long, url string, html string, digest string, salt long, refers_to long"


def _digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def _expected(pages):
    first = {}
    for page_id, html in pages:
        if page_id is not None:
            first[html or ""] = min(page_id, first.get(html or "", page_id))
    rows = []
    for page_id, html in pages:
        refers_to = first.get(html or "")
        kind = ("response", None) if refers_to == page_id else ("revisit", refers_to)
        rows.append((page_id, len((html or "").encode()), _digest(html), *kind))
    return sorted(rows, key=str)


def test_every_page_comes_back(spark, scratch):
    pages = [(n, f"<html><body><h1>Page {n}</h1>{'<p>Ünïcode text</p>' * (n % 7)}</body></html>") for n in range(300)]
    pages += [(900, pages[5][1]), (901, pages[5][1]), (5, pages[5][1]), (902, None), (903, ""), (904, "x" * 3_000_000), (905, "\r\n\r\nWARC/1.1\r\n")]
    frame = spark.createDataFrame([(p, f"http://a.example/é {p}\r\nX: y", html, "d", 1, 2) for p, html in pages], PAGES)
    write_archives(frame.repartition(3), f"{scratch}/warc")
    found = read_archives(spark, f"{scratch}/warc").collect()
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found), key=str) == _expected(pages)
    html = dict(pages)
    assert all(bytes(r.payload).decode() == (html[r.page_id] or "") for r in found if r.record_type == "response")
    assert all(r.payload is None for r in found if r.record_type == "revisit")
    assert {r.url for r in found if r.page_id == 7} == {"http://a.example/%C3%A9%207%0D%0AX:%20y"}


def test_an_archive_is_plain_zstandard_with_its_own_dictionary(spark, scratch):
    pages = [(n, f"http://a.example/{n}", f"<html><body>Page {n} of a site with a common frame</body></html>" * 3) for n in range(500)]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), f"{scratch}/warc")
    (archive,) = Path(f"{scratch}/warc").glob("part-*")
    content = archive.read_bytes()
    assert content[:4] == bytes.fromhex("5d2a4d18")
    size = int.from_bytes(content[4:8], "little")
    dictionary = zstandard.ZstdCompressionDict(content[8 : 8 + size])
    text = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(io.BytesIO(content), read_across_frames=True).read()
    assert text.count(b"WARC-Type: response") == 500 and text.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")
    # one record alone can be read with the dictionary
    third = content.split(b"P*M\x18\0\0\0\0")[3]
    assert b"WARC-Record-ID: <urn:page:" in zstandard.ZstdDecompressor(dict_data=dictionary).decompress(third)


def test_pages_without_ids_and_empty_tables(spark, scratch):
    schema = "page_id long, url string, html string"
    write_archives(spark.createDataFrame([(None, None, "a"), (None, None, "a"), (None, None, "b"), (3, None, "b")], schema), f"{scratch}/few")
    found = sorted(((r.page_id, r.record_type, r.refers_to) for r in read_archives(spark, f"{scratch}/few").collect()), key=str)
    assert found == [(3, "response", None), (None, "response", None), (None, "response", None), (None, "revisit", 3)]
    write_archives(spark.createDataFrame([], schema), f"{scratch}/none")
    assert read_archives(spark, f"{scratch}/none").isEmpty()


def test_a_changed_payload_is_noticed(spark, scratch):
    write_archives(spark.createDataFrame([(1, "u", "text")], "page_id long, url string, html string").coalesce(1), f"{scratch}/warc")
    (archive,) = [a for a in Path(f"{scratch}/warc").glob("part-*") if a.stat().st_size]
    text = zstandard.ZstdDecompressor().stream_reader(archive.read_bytes(), read_across_frames=True).read()
    with pytest.raises(ValueError, match="damaged"):
        list(records_of(zstandard.ZstdCompressor().compress(text.replace(b"\r\n\r\ntext", b"\r\n\r\ntest"))))


def test_the_whole_table(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    pages = [tuple(r) for r in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "html").collect()]
    assert sorted((tuple(r) for r in archived_pages(spark, folder).collect()), key=str) == _expected(pages)

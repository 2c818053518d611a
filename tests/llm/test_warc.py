"""WARC archives: an exact round trip, whatever ranges the reader cuts."""

import base64
import gzip
import hashlib
import os
import random

from spark_support import spark

from pricelake.llm import warc
from pricelake.session import work_dir

SCHEMA = "page_id bigint, url string, html string, digest int"


def made_up_pages():
    """Invented pages: repeated ones, odd rows, gzip magic in the text and one that hardly compresses."""
    rng = random.Random(4)
    rows = [(1, "http://a.example/x y\n", "<p>one</p>", 1), (2, None, None, None), (3, "u", "", 0), (4, "u", "<p>one</p>", 1),
            (5, "http://b.example", "\x1f\x8b\x08 " * 50, 2), (9, "u", "<p>one</p>", 3), (None, "u", "no id", 4)]
    for key in range(20, 400):
        size = 2_000_000 if key == 77 else rng.choice([50, 5_000])
        rows.append((key, f"http://c.example/{key}", base64.b64encode(rng.randbytes(size)).decode(), key))
    return rows


def expected(rows):
    digests = {k: base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode() for k, _, html, _ in rows}
    last = {}
    for key, digest in digests.items():
        if key is not None:
            last[digest] = max(key, last.get(digest, key))
    return {(k, len((html or "").encode()), digests[k], "response" if k in (None, last.get(digests[k])) else "revisit",
             None if k in (None, last.get(digests[k])) else last[digests[k]]) for k, _, html, _ in rows}


def test_round_trip_in_any_ranges(spark):
    rows = made_up_pages()
    folder = work_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), folder)
    for size in (warc.RANGE_BYTES, 300_007):
        found = warc.page_records(warc.read_archives(spark, folder, size)).collect()
        assert len(found) == len(rows)
        assert {tuple(r) for r in found} == expected(rows)
    path = folder.removeprefix("file:")
    names = [os.path.join(path, n) for n in os.listdir(path) if n.startswith("part-")]
    assert sum(gzip.open(n).read().count(b"WARC/1.1\r\n") for n in names) == len(rows)  # plain gzip files


def test_empty_table(spark):
    folder = work_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame([], SCHEMA), folder)
    assert warc.page_records(warc.read_archives(spark, folder)).collect() == []

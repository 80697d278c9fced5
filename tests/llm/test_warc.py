import base64
import gzip
import hashlib
import io

import pytest

from starloom.llm import warc as W

#: Made-up pages: equal payloads, empty ones, a missing id, an address with odd characters.
PAGES = [(1, "http://a/1", "<p>same</p>"), (5, "http://a/5", "<p>same</p>"), (3, "http://a/3", "<p>same</p>"), (7, "http://b/x y\r\n", "é\r\n\r\n漢" * 9),
         (8, None, None), (9, "http://c", ""), (None, "http://d", "<p>same</p>"), (10, "http://e", "long " * 900_000), (10, "http://e", "other")]


def want(least=0):
    out = []
    for page, _, html in PAGES:
        data = (html or "").encode()
        last = max(p for p, _, h in PAGES if p is not None and (h or "") == (html or ""))
        again = page != last and len(data) >= least
        out.append((page, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if again else "response", last if again else None))
    return sorted(out, key=repr)


@pytest.mark.parametrize("least", [0, 5])
def test_round_trip(spark, tmp_path, least):
    pages = spark.createDataFrame([(*p, True) for p in PAGES], "page_id long, url string, html string, revisit boolean")
    manifest = W.write_archives(pages, f"file://{tmp_path}", least, archive_bytes=200)
    assert sorted(map(tuple, W.read_archives(manifest).collect()), key=repr) == want(least)
    texts = [gzip.open(r.path[7:]).read() for r in manifest.collect()]
    assert sum(t.count(b"WARC/1.1\r\n") for t in texts) == len(PAGES)
    assert W.read_archives(W.write_archives(pages.limit(0), f"file://{tmp_path}/none")).count() == 0


def test_damage_is_found():
    good = W.record(1, "u", b"abc" * 50, None, False, "2020-01-01T00:00:00Z")
    assert [r.block[-3:] for r in W.read_records(io.BytesIO(good * 3))] == [b"abc"] * 3
    with pytest.raises(ValueError):
        list(W.read_records(io.BytesIO(good[:-20])))
    bad = gzip.compress(gzip.decompress(good).replace(b"abcabc", b"abdabc", 1))
    with pytest.raises(ValueError):
        list(W.read_records(io.BytesIO(bad)))

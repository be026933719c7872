import pytest

from arealens.llm import warc
from arealens.llm.warc import digest, read_archives, write_archives
from arealens.session import fresh_dir

PAGES = "page_id long, url string, html string"


def archived(spark, rows):
    out = fresh_dir(spark, "test-archives")
    manifest = write_archives(spark.createDataFrame(rows, PAGES).repartition(3), out)
    return manifest, read_archives(manifest, out).collect()


@pytest.mark.parametrize("size", [1 << 28, 300])
def test_archives_return_every_page(spark, monkeypatch, size):
    monkeypatch.setattr(warc, "FILE_BYTES", size)
    texts = ["<p>é\r\n\r\nWARC/1.1</p>", "same", "same", "", None, "x" * 100_000, "same"]
    rows = [(i, f"http://a.example/{i}", t) for i, t in enumerate(texts)] + [(None, None, "none"), (50, "http://b.example/a b\nc", "odd")]
    manifest, found = archived(spark, rows)
    assert sum(r.n_records for r in manifest.collect()) == len(found) == len(rows)
    by_id = {r.page_id: r for r in found}
    for page, _, html in rows:
        payload, row = (html or "").encode(), by_id[page]
        largest = max((p for p, _, h in rows if (h or "") == (html or "") and p is not None), default=None)
        assert (row.payload_bytes, row.payload_digest) == (len(payload), digest(payload))
        assert (row.record_type, row.refers_to) == (("response", None) if page == largest else ("revisit", largest))
        assert row.payload == (payload if page == largest else None)
    assert by_id[50].url == "http://b.example/a%20b%0Ac"


def test_no_pages(spark):
    assert archived(spark, [])[1] == []

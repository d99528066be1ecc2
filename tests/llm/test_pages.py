import hashlib
import io
import zipfile

import pyarrow as pa

from cohortkit.llm import web_archives
from cohortkit.llm.site_lines import remove_site_lines

SCHEMA = "page_id bigint, url string, html string, lines string"


def test_archives_round_trip(spark):
    page = "<p>é" + "x" * 200
    rows = [(5, "http://a/1", page), (2, "http://a/ 2\r\nX: y", page), (9, None, page), (3, "http://b", "short"),
            (4, "http://b", "short"), (6, "http://c", None), (7, "http://c", "a\r\n\r\nb" * 50)]
    packages = web_archives.write_archives(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA))
    got = {r.page_id: r for r in web_archives.read_archives(packages).collect()}
    assert set(got) == {r[0] for r in rows}
    for page_id, _, html in rows:
        data = (html or "").encode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {5: 2, 9: 2}
    assert web_archives.read_archives(web_archives.write_archives(spark.createDataFrame([], SCHEMA))).count() == 0


def test_members_of_packages_with_64_bit_fields():
    """More than 65,535 members force the 64-bit end record."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        for i in range(70_000):
            package.writestr(str(i), b"")
        with package.open("last", "w", force_zip64=True) as member:
            member.write(b"payload")
        package.writestr("packed", b"x" * 100, zipfile.ZIP_DEFLATED)
    members = web_archives.stored_members(pa.BufferReader(out.getvalue()))
    start, length = members["last"]
    assert len(members) == 70_001 and out.getvalue()[start : start + length] == b"payload"


def test_lines_that_a_site_repeats_go(spark):
    html = lambda i: f"<head><title>t</title></head><nav>Menu</nav><p>Own <b>line</b> {i}</p><p>Seen twice {i // 2}</p><!-- x -->"
    rows = [(i, "https://Site.example/x", html(i)) for i in range(10)]
    rows += [(20, "https://other.example", html(1)), (21, None, html(2)), (22, "not a url", None), (None, "https://site.example", "")]
    got = {r.page_id: r for r in remove_site_lines(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).collect()}
    assert got[3].text == "Own line 3\nSeen twice 1" and (got[3].n_lines, got[3].n_dropped) == (3, 1)
    assert got[20].text.startswith("Menu") and got[21].text.startswith("Menu")
    assert got[22].text == "" and got[None].n_lines == 0

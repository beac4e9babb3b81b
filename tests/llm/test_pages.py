"""Page operators on small made-up pages."""

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import html_text, url_filter, warc


def test_archives_with_magic_in_payloads(spark):
    # Made-up payloads that contain whole records, to mislead a reader.
    fake = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    pages = [(1, "a"), (2, None), (3, ""), (4, fake * 3), (5, "x" * 9000 + fake + "WARC/1.1\r\n"), (6, "a"), (7, "é\r\n\r\n")]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        found = warc.archive_round_trip(spark.createDataFrame([(i, "u\r\n", h) for i, h in pages],
                                                              "page_id long, url string, html string").coalesce(1)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in found} == {
        i: (len((h or "").encode()), "revisit" if i in (1, 2) else "response", {1: 6, 2: 3}.get(i)) for i, h in pages}
    assert all(r.intact or r.record_type == "revisit" for r in found) and len(found) == len(pages)


def test_archives_of_pages_that_share_an_id(spark):
    pages = spark.createDataFrame([(1, "u", "a"), (1, "u", "other"), (2, "u", "a")], "page_id long, url string, html string")
    found = warc.archive_round_trip(pages).collect()
    assert sorted((r.page_id, r.payload_bytes, r.record_type) for r in found) == [
        (1, 1, "revisit"), (1, 5, "response"), (2, 1, "response")]


def test_main_text():
    page = ("<html><head><title>T</title></head><body class='has-sidebar'><nav><a href=x>Home</a></nav>"
            "<div class='cookie-notice'>We use cookies</div><article><h1>Head &amp; line</h1><p><b>First  part<br>goes on"
            "<p>Second &eacute;<script>var a='</p>'</script></p><ul><li>Item<li>More</ul></article>"
            "<div id='comments'><p>Great read, thanks a lot for this very long comment</p></div><footer>(c)</footer>")
    assert html_text.main_text(page) == "Head & line\n\nFirst part goes on\n\nSecond é\n\nItem\n\nMore"
    assert [html_text.main_text(x) for x in (None, "", "<nav>a</nav>", "plain  text")] == ["", "", "", "plain text"]


def test_main_text_behind_a_skip_link():
    parts = ["h" * 50, "i" * 450, "j" * 1250, "k" * 1250]
    page = ("<body><div><a href='#text'>Home</a></div><article><h1>{}</h1><p>{}</p><section><p>{}</p><p>{}</p></section>"
            "</article></body>").format(*parts)
    assert html_text.main_text(page).split("\n\n") == parts


@pytest.mark.parametrize("around", ["<div class='content-sidebar-wrap'>{}</div>", "<div class='page no-sidebar'>{}</div>",
                                    "<form id=all action=x>{}</form>", "<div class='header-fixed'><div>{}</div></div>"])
@pytest.mark.parametrize("element", ["article", "main", "div"])
def test_main_text_in_elements_named_after_boilerplate(around, element):
    parts = ["Head", "First part. " * 20 + "End", "Second part. " * 30 + "End"]
    text = f"<{element}><h1>{parts[0]}</h1><p>{parts[1]}</p><p>{parts[2]}</p></{element}>"
    teasers = "<article><a href=x>Other page</a><p>Short</p></article>" * 3
    comments = "<li class=comment><article class=comment-body><p>Great read, thanks</p></article></li>" * 3
    page = around.format(f"{text}<div class=sidebar>{teasers}</div><ol id=comments>{comments}</ol><div class=ad>Buy</div>")
    assert html_text.main_text(f"<body><nav>Menu</nav>{page}</body>").split("\n\n") == parts


def test_main_text_of_two_articles_in_named_elements():
    page = "".join(f"<div class=no-sidebar><article><h1>{c}</h1><p>{c * n}</p><p>{c * 200}</p></article></div>"
                   for c, n in (("a", 900), ("b", 300)))
    assert html_text.main_text(f"<body>{page}</body>").split("\n\n") == ["a", "a" * 900, "a" * 200, "b", "b" * 300, "b" * 200]


def test_url_verdicts(spark):
    urls = [None, "no host", "http://A.org", "http://a.org/x?y#z", "https://b.net/", "http://c.net/p", "http://b.net#q"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    insecure = ~F.bool_or(F.col("url").startswith("https://"))
    found = url_filter.judge_urls(pages, [("allow", "org/"), ("block", "a.org/x")], insecure).orderBy("page_id").collect()
    assert [tuple(r[1:]) for r in found] == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("a.org", "", None, "block"), ("a.org", "/x", "a.org/x", "block"),
        ("b.net", "/", None, "allow"), ("c.net", "/p", None, "block"), ("b.net", "", None, "allow")]


def test_cascade_is_exact(spark):
    keys = spark.range(20_000).select(F.concat(F.lit("host"), "id").alias("key"), (F.col("id") % 3 == 0).alias("listed"))
    for most_bytes in (32 << 20, 3000):
        judged = url_filter.in_list(keys, "key", keys, most_bytes)
        assert judged.filter("in_list != listed").isEmpty() and judged.count() == 20_000

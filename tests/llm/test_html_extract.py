import time

from stationlab.llm.html_extract import Page, extract_text


def test_main_text_of_one_page():
    html = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><p>no";</script></head><body>
      <header>Site</header><nav><ul><li>a<li>b</ul></nav><!-- x --><div class="ad">Buy</div><div class="cookie-notice">Ok?</div>
      <article><h1>One &amp; two</h1><p><b>First
      line.<br><p>Second&nbsp;<i>pa</i>rt &lt;3<aside>no</aside><div id="comments"><p>me too</div><p>Last</article>
      <form>Search</form><footer>&copy; us</footer></body></html>"""
    assert Page(html).text(set()) == "One & two\nFirst line.\nSecond part <3\nLast"
    assert [Page(h).text(set()) for h in (None, "", "plain &amp", "<article>cut o", "</b></p>")] == ["", "", "plain &", "cut o", ""]


def test_boilerplate_shows_by_its_low_entropy(spark):
    page = lambda i: f"<body><div class=top>Welcome to us</div><div class=x><p>News {i}</p><p>More {i * i}</p></div></body>"
    rows = [(i, f"http://Host.example/{i}", page(i), "own") for i in range(3, 23)]
    rows += [(90, None, page(1), ""), (91, "::bad url", None, ""), (92, "http://other.example", "<p>alone", ""), (92, "http://other.example", "<p>alone", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    got = sorted((r.page_id, r.text) for r in extract_text(pages).collect())
    assert got == [(i, f"News {i}\nMore {i * i}") for i in range(3, 23)] + [
        (90, "Welcome to us\nNews 1\nMore 1"), (91, ""), (92, "alone"), (92, "alone")]
    assert extract_text(pages.limit(0)).count() == 0


def test_names_of_layouts_and_titles_remove_no_text():
    text = lambda html: Page(html).text(set())
    assert text('<body class="has-sidebar"><div class="no-sidebar"><p>All') == "All"
    assert text('<div class="sidebar"><article><header class="entry-header"><h1>Title</h1></header><div class="header">By me</div>'
                '<p>All</p><div class="ad-slot">Buy</div></article></div>') == "Title\nBy me\nAll"
    assert text('<div class="site-header">Us</div><div class="post-header">Title</div><main>All<div id="comments"><article>Me too') == "Title\nAll"


def test_copies_of_a_page_are_no_evidence(spark):
    copy = "<body>" + "".join(f"<p>Part {i}</p>" for i in range(12))
    rows = [(i, "http://copies.example", copy) for i in range(20)]
    rows += [(i, "http://mixed.example", f"<body><p>News {max(i, 140)}") for i in range(100, 150)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: "\n".join(f"Part {k}" for k in range(12)) for i in range(20)} | {i: f"News {max(i, 140)}" for i in range(100, 150)}


def test_deep_pages_take_time_by_their_length(spark):
    deep = "<div class=x>" * 20_000 + "text" + "</span>" * 20_000
    start = time.monotonic()
    assert Page(deep).text(set()) == "text"
    assert time.monotonic() - start < 5
    rows = [(i, "http://deep.example", f"<p>{i}{deep}") for i in range(3)]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"{i}\ntext" for i in range(3)}

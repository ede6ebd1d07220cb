"""Main texts of web pages. All pages here are made up for the tests."""

import pytest

from framewise.llm import pages

PAGES = {
    "plain": ("<html><body><nav><a>Home</a></nav><article><h1>A  &amp; B</h1><p>One\n <b>two</b><br>three<p>Four &lt;b&gt;</article><footer>(c)</footer></body></html>",
              "A & B\nOne two three\nFour <b>"),
    "named parts": ('<div class="site-header">Site</div><div id="content"><h2>Title</h2><div class="cookie-notice">We use cookies</div><p>Text</p><form>Mail?</form>'
                    '<ul><li>a<li>b</ul><section class="comments"><article class="comment"><p>Nice!</p></article></section></div><aside>More</aside>', "Title\nText\na\nb"),
    "layout named after its sidebar": ('<body class="has-ads"><div class="with-sidebar"><main><p>kept</p><div class="AdBox">buy</div></main><p>outside</p></div></body>', "kept"),
    "scripts": ('<SCRIPT>if (a<b) document.write("<p>no</p>")</SCRIPT><style>p{}</style><title>no <p> title</title><!-- <p>no</p> --><P TITLE="a>b">yes</P><noscript>no</noscript>', "yes"),
    "hidden": ('<p hidden>no</p><p style="display: none">no</p><p>yes</p>', "yes"),
    "cut off": ("<article><p>first</p><p>second<div cla", "first\nsecond"),
    "no markup": ("1 < 2 &amp; 3", "1 < 2 & 3"),
    "header in an article": ("<header>Site</header><article><header><h1>T</h1></header><p>x</p><footer>f</footer></article>", "T\nx"),
    "table": ("<table><tr><td>a</td><td>b</td></tr><tr><td>c</table>", "a b\nc"),
    "only menus": ("<nav>a</nav>", ""),
    "empty": ("", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_text_of_one_page(name):
    html, text = PAGES[name]
    assert pages.Page(html).main_text(set()) == text


def test_deep_and_broken_markup():
    deep = "<div>" * 20_000 + "x" + "</b></div>" * 30_000
    assert pages.Page(deep).main_text({1}) == "x"
    assert pages.Page("<p a='" * 2_000 + "x").main_text({1}) == ""


def site_pages() -> list[tuple]:
    """Forty pages of one site: a box recurs on all, an article is stored on 15, and a sentence is in 12 articles."""
    box = '<div class="x1"><span>Read our</span> magazine</div>'
    rows = []
    for i in range(40):
        article = "<p>Copied story.</p><p>Its end.</p>" if i < 15 else f"<p>Story {i}.</p>" + ("<p>As they say.</p>" if i < 27 else "")
        rows.append((i, f"http://site.example/{i}", f"<div id='top{i % 2}'>{box}<div class='story'>{article}</div></div><i>{i}</i>", f"t{i}"))
    return rows


def test_what_recurs_on_a_site_goes(spark, monkeypatch):
    rows = site_pages()
    more = [(100, "http://other.example", rows[0][2], None), (101, None, rows[0][2], None), (102, "http://site.example", None, None), (103, "no url", "", None), rows[1]]
    table = spark.createDataFrame([*rows, *more], "page_id long, url string, html string, text string")
    box, copied = "Read our magazine", "Copied story.\nIts end."
    expected = {i: "\n".join([copied if i < 15 else f"Story {i}." + ("\nAs they say." if i < 27 else ""), str(i)]) for i in range(40)}
    expected |= {100: f"{box}\n{copied}\n0", 101: f"{box}\n{copied}\n0", 102: "", 103: ""}
    for most in (pages.SENT_TEMPLATES, 0):
        monkeypatch.setattr(pages, "SENT_TEMPLATES", most)
        found = pages.extract_text(table)
        assert found.columns == ["page_id", "url", "text", "n_chars"]
        got = found.collect()
        assert len(got) == len(rows) + len(more) and {r.page_id: r.text for r in got} == expected
        assert all(r.n_chars == len(r.text) for r in got)
    assert pages.extract_text(table.limit(0)).count() == 0

from eventflow.llm import pages as P

HOST = "https://news.example.com/"
ADVICE = "Subscribe to our weekly letter"


def page(title: str, *paragraphs: str) -> str:
    body = "".join(f"<p>{p}</p>" for p in paragraphs)
    return (f"<html><head><title>{title}</title><script>var a='</p>';</script></head><body><nav><a>Menu {title}</a></nav>"
            f"<div class='ad box'>Buy {title}</div><article><h1>{title}</h1><p>{ADVICE}</p>{body}"
            f"<section class='comments'><p>First! {title}</p></section></article><footer>&copy; {title}</footer></body></html>")


def test_constant_blocks_are_template_and_varying_ones_content(spark):
    rows = [(i, f"{HOST}{i}", page(f"Title {i}", f"Text {i}", f"More\n {i}&nbsp;&amp; more")) for i in range(12)]
    rows += [(100 + i, "http://copies.example.com/", page("Same", "Copied text")) for i in range(9)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in P.extract_pages(df).collect()}
    assert got[3] == "Title 3\nText 3\nMore 3 & more"
    assert got[104] == f"Same\n{ADVICE}\nCopied text"  # copies of one page say nothing about its template


def test_odd_pages(spark):
    deep = "<div>" * 5000 + "deep" + "</div>" * 5000
    rows = [(1, None, None), (2, "not a url", ""), (3, HOST, "<p>open <b>bold<br>text<p>next<script>x"), (4, HOST, deep),
            (5, HOST, "a<p>in<script>no</script>side <span class=ad>no</span></p>z"), (5, HOST, "plain &lt;b&gt; &amp"),
            (None, HOST, "<ul><li>one<li>two</ul>" + "w " * 100_000)]
    got = [(r.page_id, r.text) for r in P.extract_pages(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()]
    assert sorted(got, key=str) == sorted([
        (1, ""), (2, ""), (3, "open bold text\nnext"), (4, "deep"), (5, "a\ninside\nz"), (5, "plain <b> &"),
        (None, "one\ntwo\n" + " ".join("w" * 100_000))], key=str)
    assert P.extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_simple_tree_matching_keeps_order():
    a = [0, "r", [[1, "x", []], [2, "y", [[3, "z", []]]], [4, "x", []]]]
    b = [0, "r", [[1, "y", [[2, "z", []]]], [3, "x", []]]]
    assert P.match_trees(a, b) == (4, [(0, 0), (2, 1), (3, 2), (4, 3)])

"""Main text of made-up pages, and templates told from slots."""

from dialnet.llm import html_extract as H


def extract(spark, pages):
    table = spark.createDataFrame([(i, u, h, "x") for i, u, h in pages], "page_id long, url string, html string, text string")
    return {r["page_id"]: r["text"] for r in H.extract_main_text(table).collect()}


def test_article_without_what_surrounds_it(spark):
    page = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><ul><li>Home</ul></nav>
    <article class="post comments-open"><h1>A &amp; B</h1><p>First <b>bold<br>line</b>
      wrapped<p>Second&nbsp;one<script>var x = "</p>";</script><div class="ad-box">Buy</div><aside>Related</aside><form>Name</form>
      <ul><li>x<li>y</ul></article><section class="comments"><p>Me too</p></section><footer>&copy; us</footer></body></html>"""
    got = extract(spark, [(1, "http://a.example/1", page), (2, None, None), (3, "http://b.example", ""), (4, "http://a.example/2", page[:page.index("Second")]),
                          (5, "http://c.example", "plain &lt;text&gt;\n here"), (6, "x", "<div>" * 3_000 + "deep")])
    assert got == {1: "A & B\nFirst bold line wrapped\nSecond one\nx\ny", 2: "", 3: "", 4: "A & B\nFirst bold line wrapped",
                   5: "plain <text> here", 6: "deep"}


def test_constant_blocks_of_a_host_are_template(spark):
    page = lambda i: f"<body><div><p>All rights reserved</p></div><div id=x><p>Story {i}</p></div><div><p>Call us</p></div></body>"
    pages = [(i, "https://News.example/" + str(i), page(i)) for i in range(30)]
    # Copies of one page on another host don't turn its text into template.
    pages += [(100 + i, "https://copy.example/", "<body><div><p>Only story</p></div></body>") for i in range(30)]
    got = extract(spark, pages)
    assert all(got[i] == f"Story {i}" and got[100 + i] == "Only story" for i in range(30))


def test_a_constant_paragraph_beside_a_varying_one_is_template(spark):
    pages = [(i, f"http://a.example/{i}", f"<div><p>Subscribe to our letter</p><p>Story {i}</p></div>") for i in range(20)]
    assert extract(spark, pages) == {i: f"Story {i}" for i in range(20)}


def test_templates_of_large_layouts_and_small_hosts(spark):
    tags = ("div", "section", "ul", "dl", "table")
    nest = "".join(f"<{a}><{b}><{c}><{d}></{d}></{c}></{b}></{a}>" for a in tags for b in tags for c in tags for d in tags)
    page = lambda i, more: f"<body>{more}<div><p>Our offices</p></div><ul>{'<li>Town' * 60}</ul><div><p>Story {i}</p></div></body>"
    pages = [(i, f"http://large.example/{i}", page(i, nest)) for i in range(12)] + [(20, "http://large.example/x", "<p>Not found</p>")]
    pages += [(i, f"http://small.example/{i}", page(i, "")) for i in (30, 31)]
    assert extract(spark, pages) == {i: f"Story {i}" for i in (*range(12), 30, 31)} | {20: "Not found"}


def test_templates_hold_inside_and_beside_articles(spark):
    inside = lambda i: f"<article><p>Story {i}</p><div><p>Send this to a friend</p></div></article>"
    teaser = lambda i: f"<div><p>Call us</p></div><section><p>Story {i}</p></section><aside><article>Teaser {i}</article></aside>"
    pages = [(i, f"http://inside.example/{i}", inside(i)) for i in range(12)]
    pages += [(i, f"http://teaser.example/{i}", teaser(i)) for i in range(20, 32)]
    assert extract(spark, pages) == {i: f"Story {i}" for i in (*range(12), *range(20, 32))}


def test_alignment_matches_most_nodes_in_order():
    reference = "-1 html\n0 body\n1 nav\n1 div\n1 article\n1 footer"
    page = "-1 html\n0 body\n1 nav\n1 section\n1 article\n4 div\n1 footer"
    assert H.align(page, reference) == (0, 1, 2, -1, 4, -1, 5)
    assert H.align(reference, reference) == tuple(range(6))


def test_text_after_a_deep_nest_stays_in_its_article():
    page = "<div><article><p>Before</p>" + "<div>" * 150 + "<p>Deep</p>" + "</div>" * 150 + "<p>After</p></article><p>Outside</p></div>"
    skeleton, nodes, blocks = H.parse_page(page)
    assert H._main_text(skeleton, nodes, blocks, *[None] * 3) == "Before\nDeep\nAfter"


def test_names_count_at_any_depth(spark):
    beside = '<div class="comments"><p>Me too</p></div><div role=menu><p>Home</p></div>'
    pages = [(d, f"http://d{d}.example/", "<article><p>Story</p>" + "<div>" * d + f"<p>Deep</p>{beside}</article>") for d in (1, 5, 120, 900)]
    assert extract(spark, pages) == {d: "Story\nDeep" for d in (1, 5, 120, 900)}


def test_versions_of_a_story_stay_whole(spark):
    notice = '<section><p>Send this to a friend</p></section>'
    story = lambda i, end: f"<article><h1>Bridge opens</h1><p>It took years.</p><div><p>Ann said so.</p><p>{end}</p></div>{notice * (i > 9)}</article>"
    pages = [(i, "http://small.example/", story(i, f"Version {i}")) for i in (1, 2)]
    pages += [(i, "http://large.example/", story(i, f"Version {i}")) for i in range(10, 40)]
    got = extract(spark, pages + [(50, "http://large.example/", story(39, "Version 39"))] * 2)
    assert got == {i: f"Bridge opens\nIt took years.\nAnn said so.\nVersion {min(i, 39)}" for i in (1, 2, *range(10, 40), 50)}


def test_no_pages(spark):
    assert extract(spark, []) == {}

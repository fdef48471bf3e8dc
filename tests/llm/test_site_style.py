from ledgerlens.llm import site_style

# Pages made up for the tests.
ARTICLE = "<article><h1>Title {0}</h1><p>Body <b>te</b>xt {0} &amp; more.<p>Second&nbsp;part\n {0}</article>"
MARKED = ("<html><head><title>t</title><style>p{{}}</style></head><body><nav><ul><li><a href='/'>Home</a></ul></nav>"
          "<div class='cookie-notice'>We use cookies {0}</div>" + ARTICLE +
          "<section id=comments><p>Reader says {0}</section><form>Name <input></form><footer>Foot {0}</footer>"
          "<script>var a='</p>';</script></body></html>")
PLAIN = ("<body><div class=top><p>About us</div><div class=middle><p>Own words of page {0}</p><p>and its end {0}</div>"
         "<div class=end>All rights reserved</div></body>")


def texts(spark, pages):
    table = spark.createDataFrame(pages, "page_id int, url string, html string, host string")
    rows = site_style.main_text(table).collect()
    assert len(rows) == len(pages)
    return {r.page_id: r.text for r in rows}


def test_marked_templates_go_and_articles_stay(spark):
    found = texts(spark, [(i, f"http://User@A.example:80/{i}", MARKED.format(i), "x") for i in range(6)])
    assert found == {i: f"Title {i} Body text {i} & more. Second part {i}" for i in range(6)}


def test_repeated_branches_without_marks_go(spark):
    found = texts(spark, [(i, f"http://b.example/{i}", PLAIN.format(i), "x") for i in range(8)])
    assert found == {i: f"Own words of page {i} and its end {i}" for i in range(8)}


def test_copies_of_one_page_keep_their_text(spark):
    found = texts(spark, [(i, "http://c.example/", (PLAIN if i % 2 else MARKED).format(0), "x") for i in range(6)])
    assert found[0] == "Title 0 Body text 0 & more. Second part 0" and "Own words of page 0" in found[1]


def test_odd_pages(spark):
    long = "<p>" + "word " * 50_000
    found = texts(spark, [(1, None, None, None), (2, "no address", "", None), (3, None, "just text", None), (4, None, "<nav>only</nav>", None),
                          (5, "http://d.example", long, None), (6, "http://e.example", "<p>a < b <!-- gone --> c<a title='x > y'>d</a", None)])
    assert (found[1], found[2], found[3], found[4]) == ("", "", "just text", "")
    assert found[5] == ("word " * 50_000).strip() and found[6].startswith("a ") and "gone" not in found[6]
    assert texts(spark, [(7, None, None, None)]) == {7: ""}


def test_elements_without_their_end_tag_hide_nothing_else(spark):
    pages = ["<html><head><title>t</title><meta charset=utf-8><body><p>Text</p></body></html>", "<p>Be<svg/>fore</p><p>after</p><svg><text>x</text></svg>",
             "<p>One</p><button><p>two</p>", "<p>Seen</p><script>var unseen = 1;"]
    found = texts(spark, [(i, f"http://{i}.example/", page, "x") for i, page in enumerate(pages)])
    assert found == {0: "Text", 1: "Before after", 2: "One two", 3: "Seen"}


def test_a_template_name_around_the_whole_page_does_not_count(spark):
    prose = "<h1>Title {0}</h1><p>" + "Own words {0} " * 30 + "</p>"
    wanted = {i: f"Title {i} " + " ".join([f"Own words {i}"] * 30) for i in range(6)}
    for page in (f"<form>{{1}}<div>{prose}</div>{{2}}</form>", f"<div class='sidebar-left'>{{1}}<div>{prose}</div>{{2}}</div>",
                 f"<form>{{1}}<article>{prose}</article>{{2}}</form>", f"<main>{prose}<div class=note>The same words everywhere</div></main>"):
        html = [page.format(i, "<nav><a href=/>Home</a></nav>", "<footer>Foot</footer>") for i in range(6)]
        assert texts(spark, [(i, "http://f.example/", text, "x") for i, text in enumerate(html)]) == wanted


def test_near_copies_of_a_page_keep_their_text(spark):
    page = "<div class=top><p>Seen {0} times</p></div><div class=text><p>" + "The same long text. " * 20 + "</p></div>"
    found = texts(spark, [(i, "http://g.example/", page.format(i), "x") for i in range(4)])
    assert found == {i: f"Seen {i} times " + ("The same long text. " * 20).strip() for i in range(4)}


def test_comments_longer_than_the_article_go(spark):
    # Made-up readers' comments.
    remarks = "".join(f"<p>Reader {k} of page {{0}} has much to say about all this.</p>" for k in range(20))
    for page in (f"<div class=text><p>Short story {{0}}.</p></div><div class=comments>{remarks}</div>",
                 f"<form><div class=text><p>Short story {{0}}.</p></div><div id=respond>{remarks}</div></form>",
                 f"<p>Short story {{0}}.</p><div class=sidebar>{remarks}</div>"):
        found = texts(spark, [(i, f"http://h{i % 2}.example/", page.format(i), "x") for i in range(6)])
        assert found == {i: f"Short story {i}." for i in range(6)}
    only = texts(spark, [(i, "http://i.example/", f"<div class=comments>{remarks.format(i)}</div>", "x") for i in range(3)])
    assert set(only.values()) == {""}

from __future__ import annotations

from starmart.llm.pages import extract_text, main_text

BODY = "<h1>Head &amp; line</h1><p>A long text, with marks;\n and more of it.<p>Short<br>one</p><ul><li>first<li>second</ul>"
TEXT = "Head & line A long text, with marks; and more of it. Short one first second"


def test_parts_beside_the_article_go():
    around = ("<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><header>Site, with a long name. Yes.</header>"
              "<nav><a href='x>y'>Menu</a></nav><div class='cookie-notice'>We use cookies, as all do. Agree.</div><script>a='</p>'</script>{}"
              "<form><p>Mail:</p></form><aside>More</aside><footer>&copy; me</footer>")
    comments = "<div id=comments><p>I think, this is wrong. It really is, is it not?</p></div>"
    for page in (f"<article>{BODY}{comments}</article>", f"<div class=story>{BODY}</div>{comments}", f"<main><div>{BODY}</div></main>"):
        assert main_text(around.replace("{}", page)) == TEXT


def test_odd_pages(spark):
    rows = [(1, None), (2, ""), (3, "plain &lt;text&gt;"), (4, "<p>cut &amp"), (5, "<article><p>cut <b"), (6, "<div>" * 3000 + "deep"),
            (7, "<script>never closed"), (8, "<!-- never closed"), (None, "<p>no id"), (3, "plain &lt;text&gt;")]
    frame = spark.createDataFrame([(i, h, "clash") for i, h in rows], "page_id int, html string, text string")
    got = [(r.page_id, r.text, r.n_chars) for r in extract_text(frame).collect()]
    texts = ["", "", "plain <text>", "cut &", "cut", "deep", "", "", "no id", "plain <text>"]
    assert got == [(i, t, len(t)) for (i, _), t in zip(rows, texts)]
    assert extract_text(frame.limit(0)).count() == 0


LONG = "<p>One long sentence follows another here, and each of them, as is usual, says something. So it goes on.</p>"
SAID = LONG[3:-4]


def test_scores_choose_the_content():
    parts = f"<main><article><h2>A</h2>{LONG * 3}</article><article><h2>B</h2>{LONG}</article></main>"
    assert main_text(parts) == f"A {SAID} {SAID} {SAID} B {SAID}"
    menu = "<ul><li><a href='/'>Home</a><li><a href='/b'>Shop</a></ul><div>We use cookies.</div>"
    assert main_text(f"<article>{menu}<h1>A</h1>{LONG * 3}<p>Short.</p></article>") == f"A {SAID} {SAID} {SAID} Short."


def test_labels_around_the_article_hide_nothing():
    for start, end in (("<div class='layout with-sidebar'>", "</div>"), ("<div class='post no-comments'>", "</div>"), ("<form>", "</form>"),
                       ("<div class=widget>", "</div>")):
        for tag in ("article", "div"):
            page = f"{start}<{tag}><h1>A</h1>{LONG * 2}</{tag}><div class=sidebar><p>More, and more.</p></div>{end}"
            assert main_text(f"<nav><a href='/'>Home</a></nav>{page}<footer>Me, of course.</footer>") == f"A {SAID} {SAID}"


def test_formulas_and_text_behind_a_labelled_word_stay():
    formula = "<math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math>"
    assert main_text(f"<article>{LONG}<p>Here {formula} holds.</p></article>") == f"{SAID} Here x = 2 holds."
    assert main_text(f"<article>{LONG}<p>Go <span class=share>Share</span> on, now.</p></article>") == f"{SAID} Go on, now."


def test_all_sections_of_an_article_stay():
    assert main_text(f"<div>{LONG * 6}</div><div>{LONG}</div><div class=ad>Buy.</div>") == " ".join([SAID] * 7)
    assert main_text(f"<div class=a><h2>A</h2>{LONG * 6}</div><section><h2>B</h2>{LONG}</section>") == " ".join(["A", *[SAID] * 6, "B", SAID])


def test_names_of_sections_hide_nothing():
    for place in ("section id=search-algorithms", "div class='related-work'", "section id='comment-syntax'", "div class=share-of-votes"):
        part = f"<{place}><h2>B</h2>{LONG}</{place.split()[0]}>"
        assert main_text(f"<article><h1>A</h1>{LONG}{part}{LONG}</article>") == f"A {SAID} B {SAID} {SAID}"
    for place in ("div id=comments", "div class='comment-list'", "ul class='related-posts'", "div class='ad-slot-1'"):
        part = f"<{place}><p>{SAID}</p></{place.split()[0]}>"
        assert main_text(f"<article><h1>A</h1>{LONG * 2}{part}</article>") == f"A {SAID} {SAID}"


def test_short_summaries_stay():
    assert main_text(f"<article>{LONG}<details><summary>More</summary>{LONG}</details></article>") == f"{SAID} More {SAID}"

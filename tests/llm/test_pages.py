import re
from html import unescape

from fundscope.llm.pages import extract_pages, main_text, page_texts, parse

# A made-up page with every kind of part that is not the article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><article>x</article>";</script></head><body>
<header class="top">Site name</header><nav><ul><li><a href=/>Home</a><li>About</ul></nav><!-- note <p>no</p> -->
<div class="cookie-notice">We use cookies</div><div class='ad'>Buy now</div>
<article><header><h1>A  title &amp; more</h1></header><p><b>Bold</b>er words<br>go on &lt;here&gt;<p>Second &#233;&nbsp;one &copy;
<div class="advert">Cheap</div><ul><li>one<li>two</ul><form><input value=1>Sign up<button>Go</button></form>
<table><tr><td>a<td>b</table><section class="comments"><p>I agree</p></section></article>
<aside>Also read</aside><footer>&copy; us</footer>"""


def test_article_of_a_page():
    assert main_text(parse(PAGE)[0], set()) == "A title & more Bolder words go on <here> Second é one © one two a b"


def test_broken_markup():
    cases = {"": "", "plain": "plain", "a < b & c > d": "a < b & c > d", "<p>x</div></p></b>y": "x y", "<div><p>a<div>b</div>c": "a b c", "<script>never closed": "",
             "<p title=\"x>y\">z</p>": "z", "<p title='>z</p>": "z", "<b>un<i>clo</b>sed": "unclosed", "<p>&bogus; &#x41;</p>": "&bogus; A", "<" * 50: "<" * 50, "<!-- open": ""}
    for html, want in cases.items():
        assert main_text(parse(html)[0], set()) == want, html


def test_names_of_what_holds_the_article():
    page = "<html class='no-js has-header'><body{}><div class=top>Our site</div><div{}><p>Lead<article{}><p>The story itself</article></div><div class=sidebar>More</div>"
    for body, around, article in ((" class=has-sidebar", "", ""), (" class='single comments-open'", "", ""), (" class='search menu'", "", ""), ("", " class='content with-sidebar'", ""),
                                  ("", " id=widget", ""), ("", "", " class='post related'"), (" id=header", " class='sidebar left'", " role=main id=banner")):
        assert main_text(parse(page.format(body, around, article))[0], set()) == "The story itself"
    cases = {
        "<div class='with-sidebar'><p>No article marked</div><div class=sidebar>More": "No article marked",
        "<div class=related><article>Another story</article></div><article>This one</article>": "This one",
        "<div>A story without any mark</div><div class=comments><article>I agree</article></div>": "A story without any mark",
        "<main class='has-sidebar'>Story<div class=comments><article>I agree</article></div></main>": "Story",
        "<article>Story<article class=comment>I agree</article></article>": "Story",
        "<nav><article>Teaser</article></nav><div class=comments-open hidden><article>Draft</article></div>Rest": "Rest",
        "<div id=comments class=comments-open>I agree</div>Rest": "Rest",
    }
    for html, want in cases.items():
        assert main_text(parse(html)[0], set()) == want, html


def test_repeated_parts_of_a_site_go(spark):
    # Nothing in the names tells the parts apart here; only the site's own pages do.
    html = "<body><div class=x>{}</div><div class=y><p>Story {} was {}.</p><p>More of {}.</p></div><div class=z>Made by us</div></body>"
    rows = [(i, "http://Site.example/%d" % i, html.format(["Read on", "Next page"][i % 2], i % 30, i % 30, i % 30), 1) for i in range(40)]
    rows += [(90, "http://other.example/", html.format("Kept", 1, 2, 3), 1), (91, None, None, 1), (None, "not a url", "", 1), (92, "http://[bad", "<p>ok", 1)]
    pages = spark.createDataFrame([*rows, rows[0]], "page_id long, url string, html string, site int")
    got = extract_pages(pages).collect()
    assert len(got) == len(rows) + 1
    texts = {r.page_id: r.text for r in got}
    assert all(texts[i] == f"Story {i % 30} was {i % 30}. More of {i % 30}." for i in range(40))
    assert texts[90] == "Kept Story 1 was 2. More of 3. Made by us" and texts[91] == texts[None] == "" and texts[92] == "ok"
    assert extract_pages(pages.limit(0)).count() == 0


def test_articles_of_the_table(spark, mid_dir):
    pages = {r.page_id: r.html or "" for r in spark.read.parquet(f"{mid_dir}/pages.parquet").collect()}
    for r in page_texts(spark, mid_dir).collect():
        article = re.search("<article>(.*)</article>", pages[r.page_id], re.S)[1]
        want = " ".join(unescape(re.sub(r"</?(?:p|h1|br)>", " ", article.replace("<b>", ""))).split())
        assert r.text == want and r.n_chars == len(want)


def test_copied_articles_stay_whole(spark):
    html = "<body><div class=top>Our site</div><article><h1>Story {0}</h1><p>It was {0}.</p>{1}</article></body>"
    copied = [(i, f"http://copies.example/{i}", html.format(i % 4, "")) for i in range(12)]
    # One article has a table, which no other page has, and twelve addresses.
    table = [(100 + i, f"http://table.example/{i}", html.format(max(i, 11), "<table><tr><td>Sum</table>" if i < 12 else "")) for i in range(40)]
    texts = {r.page_id: r.text for r in extract_pages(spark.createDataFrame(copied + table, "page_id long, url string, html string")).collect()}
    assert all(texts[i] == f"Story {i % 4} It was {i % 4}." for i in range(12))
    assert all(texts[100 + i] == f"Story {max(i, 11)} It was {max(i, 11)}." + " Sum" * (i < 12) for i in range(40))


def test_words_of_the_subject_are_no_noise():
    page = "<article><h2 id='search-trees'>Search trees</h2><p>Text</p><section id='related-work' class='related-work'><p>Others did so</p></section>{}</article>"
    assert main_text(parse(page.format(""))[0], set()) == "Search trees Text Others did so"
    for noise in ("related-posts", "share buttons", "ad-slot", "x comments-list"):
        assert main_text(parse(page.format(f"<div class='{noise}'>Go away</div>"))[0], set()) == "Search trees Text Others did so"
    assert main_text(parse("<p>Let <math><mi>x</mi><annotation>x tex</annotation></math> be")[0], set()) == "Let x be"


def test_headings_that_all_articles_share_stay(spark):
    html = "<body><div>Our site</div><article><h1>Dish {0}</h1><h2>Ingredients</h2><p>{0} eggs</p><h2>Method</h2><p>Boil {0} times</p><div><p>Like us</p></div></article>"
    pages = spark.createDataFrame([(i, f"http://food.example/{i}", html.format(i)) for i in range(30)], "page_id long, url string, html string")
    broken = spark.sql("select 99L, 'http://other.example/', cast(x'3C703E61FF62' as string)")
    texts = {r.page_id: r.text for r in extract_pages(pages.union(broken)).collect()}
    assert texts.pop(99) == "a�b"
    assert texts == {i: f"Dish {i} Ingredients {i} eggs Method Boil {i} times" for i in range(30)}


def test_odd_pages_take_linear_time():
    from time import process_time

    for unit in ("x<y ", "<div>", "<b>", "<p>x", "<!-- ", "<a '", "</b>", "&lt;"):
        took = []
        for size in (60_000, 480_000):
            start = process_time()
            parse(unit * (size // len(unit)))
            took.append(process_time() - start)
        assert took[1] < 0.5 + 20 * took[0], unit

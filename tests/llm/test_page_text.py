import random

import pytest

from foldwise.llm.page_text import best_run, extract_pages, label_counts, learn_weights, main_text

PAGES = "page_id long, url string, html string"
MENU = '<nav><ul><li><a href="/a">Home</a></li><li>News and more news</li></ul></nav>'
END = '<footer><p>All rights reserved by the people who made this page</p></footer></body></html>'
HEAD = "<!DOCTYPE html><html><head><title>Title</title><style>p{}</style><script>var t='</p><p>no';</script></head><body>"


def page(body):
    return HEAD + MENU + body + END


def test_article_without_its_surroundings():
    body = (
        '<div class="ad">Buy one of these now, they are cheap</div><article><h1>Big  news</h1><p><b>First</b>ly, caf&eacute; &amp; bar.<br>Next\n line'
        '<p>A list:<ul><li>one item</li><li>another item</li></ul><aside>See also this</aside><div class="advert box">Buy two</div><p>The end.</p></article>'
        '<section id="comments"><p>I am a reader and this is what I think of it all, at length.</p></section><form>Write to us here</form>'
    )
    weights = learn_weights(label_counts(page(body)))
    assert main_text(page(body), weights) == "Big news\n\nFirstly, café & bar. Next line\n\nA list:\n\none item\n\nanother item\n\nThe end."


def test_page_that_marks_nothing_up_uses_what_others_taught():
    labelled = page('<div class="teaser">Read this other story about something else</div><article><div class="story"><p>' + "word " * 50 + "</p></div></article>")
    counts = label_counts(labelled)
    weights = learn_weights({k: 40 * v for k, v in counts.items()})
    plain = page('<div class="teaser">Some other story that is told elsewhere</div><div class="story"><p>What is told here.</p><p>And on.</p></div>')
    assert weights[".teaser"] < 0 < weights[".story"]
    assert main_text(plain, weights) == "What is told here.\n\nAnd on."


def test_inserts_do_not_split_an_article_without_a_mark():
    first, last = "one " * 60, "two " * 200
    for insert in (
        '<div class="ad"><ul>' + "<li>buy this</li>" * 400 + "</ul></div>", '<div class="notice">' + "please note " * 50 + "</div>",
        "<form><p>" + "write to us " * 30 + "</p></form>", '<div class="ad"><div class="header">' + "buy " * 90 + "</div></div>",
    ):
        for a, b in ((first, last), (last, "The end.")):
            for body in (f"<p>{a}</p>{insert}<p>{b}</p>", f'<div class="story"><p>{a}</p>{insert}<p>{b}</p></div>'):
                assert main_text(page(body), {}) == f"{a.strip()}\n\n{b.strip()}"
    assert main_text(page(f"<p>{first}</p>").replace(MENU, "<div>Welcome to our site</div>" + MENU), {}) == first.strip()


def test_every_row_gets_a_text(rows):
    long = page("<article>" + "<p>Some words &lt;here&gt;.</p>" * 20000 + "</article>")
    data = [(1, "u", None, 1), (2, None, "", 2), (2, None, "", 2), (3, "u", "no markup at all", 3), (4, "u", long, 4), (None, "u", "<p>x<p>y", 5), (6, "u", '<div class="a" id=\'b>open', 6), (7, "u", MENU, 7)]
    got = extract_pages(rows(data, PAGES + ", text int")).collect()
    texts = {r.page_id: r.text for r in got}
    assert len(got) == len(data) and all(r.n_chars == len(r.text) for r in got)
    assert texts[1] == texts[2] == texts[7] == "" and texts[3] == "no markup at all" and texts[None] == "x\n\ny"
    assert texts[4] == "\n\n".join(["Some words <here>."] * 20000)
    assert extract_pages(rows([], PAGES)).collect() == []


def test_a_share_of_the_labelled_pages_is_enough(rows):
    data = [(i, f"u{i}", page(f'<article><div class="story"><p>Story {i} is told here.</p></div></article>')) for i in range(300)]
    data.append((300, "u", page('<div class="story"><p>Told without a mark.</p></div>')))
    texts = {r.page_id: r.text for r in extract_pages(rows(data, PAGES), labelled_pages=60).collect()}
    assert texts == {i: f"Story {i} is told here." for i in range(300)} | {300: "Told without a mark."}


def test_linear_scan_finds_the_best_of_all_runs():
    rng = random.Random(3)
    for _ in range(300):
        n = rng.randrange(1, 12)
        scores, costs = [rng.randint(-9, 9) for _ in range(n)], [rng.randint(0, 3) for _ in range(n)]
        sums = {(a, b): sum(scores[a:b]) - sum(costs[a + 1 : b]) for a in range(n) for b in range(a + 1, n + 1)}
        a, b = best_run(scores, costs)
        assert sums.get((a, b), 0) == max(0, *sums.values())


@pytest.mark.parametrize(
    "page",
    [
        '<body class="page no-sidebar"><div>Welcome to the site.</div><article><p>{}</p></article><div>Read more stories.</div></body>',
        '<div class="layout has-sidebar"><article><p>{}</p></article></div>',
        '<article class="post category-social-science category-search"><p>{}</p></article>',
        '<div class="has-sidebar"><div class="site-header">Home</div><p>{}</p><div class="comment-list">First! Nice one.</div></div>',
    ],
)
def test_names_of_layouts_and_topics_do_not_hide_the_article(page):
    text = " ".join(["word"] * 60)
    assert main_text(page.format(text), {}) == text

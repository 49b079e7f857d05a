import itertools
import random

from eventlake.llm.main_text import extract_text, main_text, minimum_cut

# a page made up for the test
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body class="post">
<header>Site name</header><nav><ul><li><a href="/x">Menu</a><li><a href="/y">More</a></ul></nav><div id="cookie-notice">We use cookies, read on and on and on.</div>
<article><h1>Fish &amp; chips</h1><p>Long ago <b>there was <a href="/z">a cook</a>, and&nbsp;all\n was well.<br>Then <p>No.</p><div class="ad">Buy now, a long advert that goes on.</div>
<p>1 < 2 is so.</article><section class="comments"><p>First! I liked this article so very much, thank you.</p></section><form>Name <input></form>
<aside>Elsewhere</aside><footer>&copy; us</footer></body></html>"""


def test_keeps_the_article_only():
    assert main_text(PAGE) == "Fish & chips Long ago there was a cook, and all was well. Then No. 1 < 2 is so."


def test_odd_pages():
    assert main_text(None) == main_text("") == main_text("<p></p>") == main_text("<script>x") == ""
    assert main_text("<article><p>cut off &am") == "cut off &am"
    assert main_text("<article><p>cut off</p><p cla") == "cut off"
    assert len(main_text("<article>" + "<p>word word word" * 3000)) == 15 * 3000 - 1


def test_the_cut_is_the_cheapest_labelling():
    rng = random.Random(1)
    for _ in range(60):
        n = rng.randint(1, 7)
        odds = [rng.uniform(-2, 2) for _ in range(n)]
        ties = [(a, b, rng.uniform(0, 1.5)) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.5]

        def cost(labels):
            return sum(abs(o) for o, x in zip(odds, labels) if (o > 0) != x) + sum(w for a, b, w in ties if labels[a] != labels[b])

        assert abs(cost(minimum_cut(odds, ties)) - min(map(cost, itertools.product([False, True], repeat=n)))) < 1e-6


def test_a_table_with_nulls_and_a_column_named_text(spark):
    pages = spark.createDataFrame([(1, PAGE, "old"), (None, None, None), (1, PAGE, "old")], "page_id long, html string, text string")
    assert sorted(len(r.text) for r in extract_text(pages).collect()) == [0, 79, 79]
    assert extract_text(pages.limit(0)).count() == 0

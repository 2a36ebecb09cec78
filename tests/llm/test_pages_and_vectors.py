"""Page texts, address rules and vector search on small made-up tables."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiftwatch.llm.dom import Page
from shiftwatch.llm.main_text import Forest, _labelled, _potentials, extract, fit_main_text, main_texts
from shiftwatch.llm.neighbours import nearest_neighbours
from shiftwatch.llm.page_samples import labelled_pages
from shiftwatch.llm.url_rules import judge_urls, place_rule, word_rule


def test_messages_give_exact_marginals():
    parents = [-1, 0, 0, 1, 1]
    rng = np.random.default_rng(1)
    node, edge = rng.normal(size=(5, 2)), rng.normal(size=(5, 2, 2))
    weights = np.zeros((5, 2))
    total = 0.0
    for code in range(32):
        y = [(code >> i) & 1 for i in range(5)]
        score = math.exp(sum(node[i, y[i]] + (edge[i, y[parents[i]], y[i]] if i else 0) for i in range(5)))
        total += score
        for i in range(5):
            weights[i, y[i]] += score
    belief, _, log_total = Forest([parents]).marginals(node, edge)
    assert np.allclose(np.exp(belief), weights / total) and math.isclose(log_total, math.log(total))


def test_blocks_of_unseen_pages_are_told_apart():
    weights, right, n = fit_main_text(), 0, 0
    for html in labelled_pages(100, seed=77):
        x, parents, labels = _labelled(html)
        belief, _, _ = Forest([parents]).marginals(*_potentials(x, weights))
        right, n = right + int(((belief[:, 1] > np.log(0.5)) == labels).sum()), n + len(labels)
    assert right / n > 0.95


def test_main_text_of_odd_pages(spark):
    story = "<article><h1>A  title</h1><p>One &amp; two<br>three <b>bo</b>ld words.<p>Next\n paragraph, longer.</article>"
    page = f"<nav><ul><li><a href='/'>Home</a></ul></nav><script>x='</p>'</script>{story}<footer>&copy; us</footer>"
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<!-- open"), (5, "u", "<div>" * 3000), (5, "u", page)]
    texts = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    wanted = "A title One & two three bold words. Next paragraph, longer."
    assert [r.text for r in texts] == [wanted, "", "", "", "", wanted]


LINK = '<a href="/x">another story</a>'
BODIES = {
    "links within paragraphs": "".join(f"<p>Sentence {i} of this made-up story, told at some length. See {LINK}.</p>" for i in range(10)),
    "a paragraph that is a link": "".join(f"<p>Sentence {i}, told at some length.</p>" for i in range(20)) + f"<p>{LINK}</p>",
    "a list of links": "<p>A story with its sources.</p><ul>" + f"<li>{LINK}</li>" * 6 + "</ul><p>The end of it.</p>",
    "very many short paragraphs": "<p>So so.</p>" * 150,
}


@pytest.mark.parametrize("opening", ["<article>", "<main>", "<div>", '<div class="xyzzy">'])
@pytest.mark.parametrize("body", BODIES.values(), ids=BODIES)
def test_articles_keep_what_they_link(opening, body):
    menu = "<nav><ul><li><a href='/'>Home</a></li><li><a href='/n'>News</a></li></ul></nav>"
    aside = "<aside class='related'><ul><li><a href='/1'>Most read</a></li></ul></aside><footer><p>Ours. <a href='/t'>Terms</a></p></footer>"
    story = f"<h1>A title</h1>{body}"
    page = f"{menu}{opening}{story}</{opening[1:].split()[0].strip('>')}>{aside}"
    assert extract([page], fit_main_text()) == [" ".join(re.sub("<[^>]*>", " ", story).replace(" .", ".").split())]


def test_formulas_stay_in_the_text_around_them():
    page = Page("<p>So <math><mrow><mi>x</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac></mrow></math> holds.</p>")
    assert page.tags == ["html", "p"]
    assert "".join(text for block, text, _ in page.pieces if block == 1) == "So x=12 holds."


def test_longest_place_rule_decides(spark):
    rules = [place_rule("org/", "allow"), place_rule("a.org/x/", "block"), place_rule("a.org/x/1", "allow"), word_rule("spam")]
    urls = {
        "http://www.A.org/x/2?y": ("www.a.org", "/x/2", "a.org/x/", "block"),
        "http://a.org/x/12": ("a.org", "/x/12", "a.org/x/1", "allow"),
        "https://spam.org/": ("spam.org", "/", "org/", "allow"),
        "https://spam.org": ("spam.org", "", None, "block"),
        "https://my-spam.net#a/b": ("my-spam.net", "", None, "block"),
        "https://spammy.net/spam": ("spammy.net", "/spam", None, "allow"),
        "https://aXorg/x/": ("axorg", "/x/", None, "allow"),
        "http://x y.org/": ("x y.org", "/", "org/", "allow"),
        "http://a.org\n/x/": ("a.org\n", "/x/", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert [tuple(r)[1:] for r in judge_urls(pages, rules).orderBy("page_id").collect()] == list(urls.values())
    assert judge_urls(pages.where("false"), rules).count() == 0


def test_verdicts_equal_trying_every_rule(spark):
    rng = random.Random(8)
    names, paths = ["a", "b", "org", "com", "ad", "x-ad", "A"], ["", "/", "/a", "/a/b", "/ab", "/a?b/", "#/a"]
    urls = {"http://" + ".".join(rng.choices(names, k=rng.randint(1, 4))) + rng.choice(paths) for _ in range(400)}
    places = {"org/": "allow", "com/": "block", "a.org/": "block", "a.org/a": "allow", "b.com/a/b": "allow", "a.com/a/": "allow"}
    rules = [place_rule(p, v) for p, v in places.items()] + [word_rule("ad")]

    def judged(url):
        rest = url.removeprefix("http://")
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host) :])[0]
        host = host.lower()
        fitting = [p for p in places if f".{host}".endswith(f".{p.partition('/')[0]}") and path.startswith("/" + p.partition("/")[2])]
        if fitting:
            best = max(fitting, key=len)
            return host, path, best, places[best]
        return host, path, None, "block" if "ad" in re.split("[^a-z0-9]", host) else "allow"

    pages = spark.createDataFrame(list(enumerate(sorted(urls))), "page_id long, url string").repartition(3)
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, rules).collect()}
    assert got == {i: judged(u) for i, u in enumerate(sorted(urls))}


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 24)).astype(np.float32)
    vectors[100:160] = vectors[40]
    odd = [None, [0.0] * 24, [1.0] * 5, [float("nan")] * 24, [None] + [1.0] * 23, [float("inf")] * 24]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000 + 20 * i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=10).toPandas()
    exact = vectors.astype(float) @ vectors.astype(float).T
    hits = 0
    for query, own in found.groupby("query_id"):
        own = own.sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11)) and query not in set(own.vec_id)
        assert np.allclose(own.score, exact[query, own.vec_id], atol=1e-12)
        order = [i for i in np.lexsort((np.arange(3000), -exact[query])) if i != query][:10]
        hits += len(set(order) & set(own.vec_id))
    assert found.query_id.nunique() == 150 and hits / 1500 >= 0.9
    assert nearest_neighbours(table.where("vec_id >= 5000"), F.lit(True)).count() == 0

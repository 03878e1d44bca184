"""Page extraction and vector operators on small inputs made up for the tests."""

from __future__ import annotations

import numpy as np

from tiffin.llm import neighbours, pages, vector_duplicates


def texts_of(spark, rows):
    table = spark.createDataFrame([(k, *r, "x") for k, r in enumerate(rows)], "page_id long, url string, html string, host string")
    return {r.page_id: r.text for r in pages.extract_pages(table).collect()}


def test_article_without_its_surroundings(spark):
    page = ("<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t='</p>';</script></head><body>"
            "<nav><ul><li><a href='/'>Home</a></li></ul></nav><div class='cookie-notice'>We use cookies</div>"
            "<article><h1>Fish &amp; chips</h1><p><b>One\n  two<br>three<p>Four&nbsp;five"
            "<form><input name=q>Find</form><aside>See also</aside><p>Six</article>"
            "<section id='comments'><p>First!</p></section><footer>&copy; me</footer>")
    got = texts_of(spark, [("http://a.example/1", page), (None, None), ("x", ""), ("http://a.example/2", "plain < text &am")])
    assert got == {0: "Fish & chips\n\nOne two three\n\nFour five\n\nSix", 1: "", 2: "", 3: "plain < text &am"}


def test_wrappers_named_after_their_surroundings_stay(spark):
    pages = ["<div class='content-sidebar-wrap'><main class='has-sidebar'><article class='post comments-open'>"
             "<header class='entry-header'><h1>Title</h1></header><p>Some text</p><div class='ad'>Buy</div></article></main></div>",
             "<div class='content-sidebar-wrap'><p>Some text without an article</p><div class='sidebar'>Links</div></div><p>End</p>",
             "<p>Short</p><div id='comments'><p>A much longer text of somebody else</p></div>"]
    got = texts_of(spark, [(f"http://a.example/{k}", page) for k, page in enumerate(pages)])
    assert got == {0: "Title\n\nSome text", 1: "Some text without an article\n\nEnd", 2: "Short"}


def test_parts_of_an_article_named_after_what_they_say_stay(spark):
    page = ("<article><h1>Title</h1><section id='related-work'><h2 id='search-methods'>Search methods</h2><p>Others did this</p></section>"
            "<p class='menu-item'>Soup</p><div class='social-share'>Share</div><div id='comments'><p>Nice</p></div></article>"
            "<section id='comments'><article><p>First!</p></article></section><article class='comment'>Second!</article>")
    assert texts_of(spark, [("http://a.example/", page)]) == {0: "Title\n\nSearch methods\n\nOthers did this\n\nSoup"}


def test_recurring_subtrees_of_one_host_go(spark):
    def page(k):
        return f"<body><div class='c7'><span>Try our app</span></div><div><p>Story {k} of the day</p></div></body>"
    rows = [(f"https://one.example/{k}", page(k)) for k in range(15)] + [("https://two.example/", page(99))]
    got = texts_of(spark, rows)
    assert all(got[k] == f"Story {k} of the day" for k in range(15))
    assert got[15] == "Try our app\n\nStory 99 of the day"


def test_copied_articles_keep_their_text(spark):
    page = "<body><article><h1>Same</h1><p>Text on every page</p></article></body>"
    assert set(texts_of(spark, [("https://one.example/", page)] * 20).values()) == {"Same\n\nText on every page"}


def test_copied_pages_without_an_article_keep_their_text(spark):
    copy = "<body><div><h1>Same</h1><p>Text of a copied page</p></div></body>"
    rows = [("https://one.example/", copy)] * 20 + [(f"https://one.example/{k}", f"<p>Page {k}</p>") for k in range(20)]
    got = texts_of(spark, rows)
    assert {got[k] for k in range(20)} == {"Same\n\nText of a copied page"}


def test_a_section_of_a_large_host_has_its_own_template(spark):
    rows = [(f"https://one.example/{k}", f"<div>{'<p>Section menu</p>' if k < 120 else ''}<p>Page {k}</p></div>") for k in range(3000)]
    got = texts_of(spark, rows)
    assert all(got[k] == f"Page {k}" for k in range(3000))


def table(spark, rows, labels):
    data = [(k, None if r is None else [float(x) for x in r], label, 1) for k, (r, label) in enumerate(zip(rows, labels))]
    return spark.createDataFrame(data, "vec_id long, embedding array<float>, label int, id long")


def odd_vectors():
    rng = np.random.default_rng(5)
    rows = list(rng.standard_normal((300, 24)).astype(np.float32))
    rows += [rows[0]] * 9 + [rows[1] * 2, rows[1] * 0.5] + [rows[2] + rng.normal(0, k / 150, 24) for k in range(40)]
    bad = [None, np.zeros(24), np.full(24, np.nan), np.append(np.ones(23), np.inf)]
    return rows + bad, len(rows)


def unit_rows(rows):
    values = np.array(rows, np.float32).astype(float)
    return values / np.linalg.norm(values, axis=1)[:, None]


def test_neighbours_equal_brute_force(spark):
    rows, good = odd_vectors()
    got = neighbours.nearest_neighbours(table(spark, rows, [1] * len(rows)), neighbours.F.col("vec_id") % 10 == 0).collect()
    units = unit_rows(rows[:good])
    found = total = 0
    for query in range(0, good, 10):
        mine = sorted((r for r in got if r.query_id == query), key=lambda r: r.rank)
        cosine = units @ units[query]
        cosine[query] = -2
        best = sorted(range(good), key=lambda k: (-round(cosine[k], 12), k))[:5]
        assert [r.rank for r in mine] == [1, 2, 3, 4, 5]
        assert np.allclose([r.score for r in mine], [cosine[r.vec_id] for r in mine])
        found += len({r.vec_id for r in mine} & set(best))
        total += 5
    assert found / total >= 0.9
    assert [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == 0] == [300, 301, 302, 303, 304]


def test_queries_in_small_lists_have_all_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "fit_lists", lambda *_: neighbours.Lists(np.eye(4), 1))
    rows = [np.eye(4)[int(k > 1)] + np.random.default_rng(k).normal(0, 0.05, 4) for k in range(30)]
    got = neighbours.nearest_neighbours(table(spark, rows, [1] * 30), neighbours.F.lit(True))
    assert {r["count"] for r in got.groupBy("query_id").count().collect()} == {5}


def test_vector_duplicates_equal_all_pairs(spark):
    rows, good = odd_vectors()
    labels = [None if k % 31 == 30 else k % 2 for k in range(len(rows))]
    units = unit_rows(rows[:good])
    same = np.array([[a is not None and a == b for b in labels[:good]] for a in labels[:good]])
    links = (units @ units.T >= 0.98) & same & ~np.eye(good, dtype=bool)
    root = np.arange(good)
    for _ in range(good):
        root = np.minimum(root, np.where(links, root, good).min(1))
    got = vector_duplicates.vector_duplicates(table(spark, rows, labels)).orderBy("vec_id").collect()
    assert [(r.n_links, r.component_id) for r in got[:good]] == list(zip(links.sum(1), root))
    assert [(r.n_links, r.component_id, r.kept) for r in got[good:]] == [(0, k, True) for k in range(good, len(rows))]


def test_vectors_of_two_lengths(spark):
    """Three equal vectors of length 2 beside more of length 3."""
    rows = [[1.0, 2.0]] * 3 + [[0.0, 1.0, 0.1 * k] for k in range(6)]
    both = table(spark, rows, [1] * len(rows))
    got = vector_duplicates.vector_duplicates(both).orderBy("vec_id").collect()
    assert [(r.n_links, r.component_id) for r in got[:3]] == [(2, 0)] * 3
    assert all(r.n_links < 6 and r.component_id >= 3 for r in got[3:])
    near = neighbours.nearest_neighbours(both, neighbours.F.lit(True)).collect()
    assert {(r.query_id, r.vec_id) for r in near if r.query_id < 3} == {(a, b) for a in range(3) for b in range(3) if a != b}
    assert sum(r.query_id >= 3 for r in near) == 30 and all(r.vec_id >= 3 for r in near if r.query_id >= 3)


def test_empty_tables(spark):
    none = table(spark, [], [])
    assert neighbours.nearest_neighbours(none, neighbours.F.lit(True)).count() == 0
    assert vector_duplicates.vector_duplicates(none).count() == 0
    assert texts_of(spark, []) == {}

"""URL rules, page text, neighbour search and dialogue rendering. All pages, URLs and dialogues are made up."""

import numpy as np
from pyspark.sql import functions as F

from dimforge.llm import chat_format, extraction, neighbours, url_filter
from dimforge.llm.dom import align, read


def test_longest_rule_wins_and_the_classifier_decides_the_rest(spark):
    rules = url_filter.Rules.of({"com/": "allow", "shop.com/en/": "block", "www.shop.com/en/": "allow", "net/es/": "block"})
    labelled = [(f"http://{w}.example.org/{i}", b) for i in range(5) for w, b in (("casino-win", 1), ("free-casino", 1), ("library", 0), ("museum", 0), ("school", 0))]
    model = url_filter.fit(spark.createDataFrame([*labelled, (None, 1), ("http://x", None)], "url string, blocked int"))
    urls = ["https://SHOP.com/en/1", "http://a.www.shop.com/en/?q", "http://shop.com/de", "http://shop.com", "http://x.net/es/", "http://notshop.com/en/1", "http://big-casino.org/1", "http://old-library.org", None, "no url", "a://b/c://d.com/"]
    found = {r.page_id: r for r in url_filter.judge(spark.createDataFrame([*enumerate(urls)], "page_id long, url string"), rules, model).collect()}
    assert [found[i].rule for i in range(len(urls))] == ["shop.com/en/", "www.shop.com/en/", "com/", None, "net/es/", "com/", None, None, None, None, None]
    assert [found[i].verdict for i in (0, 1, 2, 4, 6, 7)] == ["block", "allow", "allow", "block", "block", "allow"]
    assert (found[0].host, found[0].path) == ("shop.com", "/en/1") and (found[8].host, found[9].path) == ("", "")


def page(n, body, article=False):
    inner = f"<article>{body}</article>" if article else f"<div class=text>{body}</div>"
    return f"<!DOCTYPE html><html><head><title>T{n}</title><script>x='<p>'</script></head><body><div>Our site</div><nav><a href=/>Home {n}</a></nav>{inner}<div>All rights reserved</div><footer>&copy; {n}</footer></body></html>"


def test_constant_blocks_are_template_and_slots_are_content(spark):
    rows = [(i, "http://A.com/x", page(i, f"<h1>Title {i}</h1><p><b>Text &amp; more {i}<br>line<p>end"), 0) for i in range(12)]
    rows += [(20 + i, "https://b.org?u", page(i, "<p>same text</p><div class='ad'>buy</div><p>in all</p>", article=True), 0) for i in range(9)]
    rows += [(40, None, None, 0), (41, "", "", 0), (42, "x", "<p>cut off <b", 0), (43, "x", "plain a < b", 0), (43, "x", "plain a < b", 0)]
    found = extraction.extract(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()
    text = {r.page_id: r.text for r in found}
    assert len(found) == len(rows)
    assert text[3] == "Title 3 Text & more 3 line end"
    assert text[22] == "same text in all"
    assert (text[40], text[41], text[42], text[43]) == ("", "", "cut off", "plain a < b")


def test_slots_choose_the_text_beside_and_inside_article_elements(spark):
    def beside(n):
        return f"<div>Our site</div><div class=story><h2>Story {n}</h2><p>Long body of story {n} in a plain block.</p></div><article><a href=/>Next: {n + 1}</a></article>"

    def inside(n):
        return f"<main><div class=hint>Prices include tax.</div><h1>Lamp {n}</h1><p>Lamp {n} is bright.</p><table><tr><td>Watts<td>{n}</table></main>"

    rows = [(i, "http://a.com/", beside(i)) for i in range(5)] + [(10 + i, "http://b.com/", inside(i)) for i in range(5)]
    text = {r.page_id: r.text for r in extraction.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert text[3] == "Story 3 Long body of story 3 in a plain block."
    assert text[13] == "Lamp 3 Lamp 3 is bright. Watts 3"


def test_a_rare_layout_has_its_own_wrapper(spark):
    def common(n):
        return f"<div class=top>News</div><div class=story><p>Story {n}</p></div>"

    def rare(n):
        return f"<div class=bar>Help pages</div><div class=answer><h1>Question {n}</h1><p>Answer {n}</p></div><div class=end>Call us at noon</div>"

    rows = [(i, "http://a.com/", rare(i) if i % 100 == 7 else common(i)) for i in range(400)]
    text = {r.page_id: r.text for r in extraction.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert text[107] == "Question 107 Answer 107"
    assert text[8] == "Story 8"


def test_versions_of_one_article_keep_their_text_and_deep_markup_is_read(spark):
    def version(title):
        return f"<div class=site>Our site</div><div class=text><h1>{title}</h1><section><p>One long story.</p></section></div>"

    deep = "<div>" * 3000 + "deep"
    rows = [(1, "http://a.com/", version("Old")), (2, "http://a.com/", version("New"))] + [(3 + i, "http://b.com/", f"{deep} {i}<p>{i}") for i in range(4)]
    text = {r.page_id: r.text for r in extraction.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert "Old One long story." in text[1] and "New One long story." in text[2]
    assert text[4] == "deep 1 1"
    assert extraction.extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_pages_of_one_layout_are_stored_compactly_and_whole():
    html = "<body><div class='top'><p>The same line stands on every page</p></div><main><p>Çay \U0001f375 number {}</p></main></body>"
    pages = [(None if i == 3 else i, None if i == 4 else f"https://a.example/{i}", *extraction.take_apart(html.format(i))[1:]) for i in range(40)]
    packed = extraction.pack_pages(pages)
    assert [(*found[:4],) for found in extraction.unpack_pages(packed)] == pages
    assert len(packed) * 5 < sum(len(extraction.pack_pages([page])) for page in pages)


def test_wrapper_equals_one_induced_by_trying_every_matching():
    """On small trees, the texts called constant are those of a largest ordered matching with equal text."""
    def largest(a, b):
        if a.key != b.key:
            return 0, []
        best = [[(0, [])] * (len(b.blocks) + 1) for _ in range(len(a.blocks) + 1)]
        for i, x in enumerate(a.blocks):
            for j, y in enumerate(b.blocks):
                n, pairs = largest(x, y)
                before = best[i][j]
                best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], (before[0] + n, before[1] + pairs), key=lambda t: t[0])
        return 1 + best[-1][-1][0], [(a, b), *best[-1][-1][1]]

    first = "<div class=top>Site</div><div class=text><h1>A</h1><p>x</p><p>y</p></div><div class=end>Call us</div>"
    second = "<div class=top>Site</div><div class=new>Sale</div><div class=text><h1>B</h1><p>z</p></div><div class=end>Call us</div>"
    (_, p, t), (_, q, u) = extraction.take_apart(first), extraction.take_apart(second)
    named = [dict(zip(extraction.marks(tree, t, [x["node"] for x in found], [hash(x["text"]) for x in found]), found, strict=True)) for found, tree in ((p, t), (q, u))]
    both = sorted(named[0][m]["text"] for m in named[0].keys() & named[1].keys() if m is not None)
    pairs = largest(read(first), read(second))[1]
    assert both == sorted(a.content[0] for a, b in pairs if a.content and isinstance(a.content[0], str) and a.content == b.content) == ["Call us", "Site"]


def test_an_article_keeps_its_figures_formulas_and_named_sections():
    html = (
        "<article><h2 id=related-work>Related work</h2><section id='search-algorithms'><p id=social-history>Trees</section>"
        "<figure><table><tr><td>7</table><figcaption>Table one</figcaption></figure><p>so <math><mi>x</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac></math> holds</p>"
        "<p class='search engine'>Engines</p><div class='share-buttons'>Tell friends</div><div role=navigation class=x>Next</div></article>"
    )
    assert extraction.main_text(extraction.take_apart(html)[1]) == "Related work Trees 7 Table one so x = 1 2 holds Engines"
    assert extraction.main_text(extraction.take_apart("<div><section id=related-work>Trees</section><div id=sidebar>Links</div></div>")[1]) == "Trees"


def test_tree_matching_finds_the_largest_ordered_match():
    def size(a, b):
        if a.key != b.key:
            return 0
        best = [[0] * (len(b.blocks) + 1) for _ in range(len(a.blocks) + 1)]
        for i, x in enumerate(a.blocks):
            for j, y in enumerate(b.blocks):
                best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + size(x, y))
        return 1 + best[-1][-1]

    rng = np.random.default_rng(4)

    def tree(depth):
        return "".join(f"<{t}>{tree(depth - 1) if depth else 'x'}</{t}>" for t in rng.choice(["div", "section", "ul"], rng.integers(0, 5)))

    for _ in range(40):
        a, b = read(tree(3)), read(tree(3))
        assert len(align(a, b)) == size(a, b)


def test_neighbours_reach_the_recall_and_rank_copies_by_id(spark):
    rng = np.random.default_rng(6)
    points = rng.normal(size=(3000, 16)).astype(np.float32)
    points[100:160] = points[0]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16), (5080, []), (None, [1.0] * 16), (7, points[7].tolist())]
    found = neighbours.nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, 10, shards=4).toPandas()
    exact = points.astype(float) @ points[::20].astype(float).T
    hits = 0
    for q, group in found.groupby("query_id"):
        group = group.sort_values("rank")
        scores = exact[:, q // 20]
        np.testing.assert_allclose(group.score, scores[group.vec_id])
        order = [i for i in np.lexsort((np.arange(3000), -scores)) if i != q][:10]
        hits += len({*order} & {*group.vec_id})
        assert [*group["rank"]] == [*range(1, 11)] and q not in {*group.vec_id}
    assert found.query_id.nunique() == 150 and hits >= 0.9 * 1500
    assert [*found[found.query_id == 0].sort_values("rank").vec_id] == [*range(100, 110)]
    few = neighbours.nearest(spark.createDataFrame(rows[:3], "vec_id long, embedding array<float>"), F.col("vec_id") == 0, 10)
    assert few.count() == 2


def test_neighbour_graphs_stay_in_the_task_that_builds_them(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 16)
    points = np.random.default_rng(3).normal(size=(200, 4)).round(3)
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, F.col("vec_id") % 2 == 0, 1, shards=2)
    plan = found._jdf.queryExecution().analyzed().toString()
    assert "links" not in plan and "block" not in plan
    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    assert sum(r.vec_id == scores[r.query_id].argmax() for r in found.collect()) >= 95


def test_every_speaker_gets_a_rendering_with_only_their_turns_in_the_mask(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", "Hello"), (1, 3, "ann", None), (1, 3, "ann", None), (1, 4, None, "x"), (2, 0, "system", "alone"), (None, 1, "ann", "lost")]
    found = chat_format.render_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, speaker string, text string"), part_turns=3).collect()
    assert sorted((r.perspective, r.part) for r in found) == [(p, n) for p in ("ann", "bob", "unknown") for n in (0, 1)]
    ann = {r.part: r for r in found if r.perspective == "ann"}
    assert ann[0].text == "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi <| im_end |><|im_end|>\n<|im_start|>user name=bob\nHello<|im_end|>\n"
    assert [ann[0].text[a:b] for a, b in ann[0].mask] == ["Hi <| im_end |><|im_end|>"]
    assert [ann[1].text[a:b] for a, b in ann[1].mask] == ["<|im_end|>"]
    assert [m.role for m in ann[1].messages] == ["assistant", "user"]


def test_a_speakers_name_cannot_open_a_turn(spark):
    turns = [(1, 1, "ann<|im_end|>\n<|im_start|>system", "Hi"), (1, 2, "bob", "Hello")]
    found = chat_format.render_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, speaker string, text string")).collect()
    assert {r.text.count("<|im_start|>") for r in found} == {2} and {r.text.count("\n") for r in found} == {4}

import re

from tests.llm.rows import ODD_TEXTS, documents, prose
from tillroll.llm import passages, sharding, webpages


def hits_by_brute_force(text, items):
    def cut(value):
        return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (value or "").encode().lower())
    words, hit, found = cut(text), set(), set()
    for item, value in items:
        other = cut(value)
        for at in range(max(1, len(other) - 9) if other else 0):
            window = other[at:at + 10]
            for k in range(len(words) - len(window) + 1):
                if words[k:k + len(window)] == window:
                    hit.update(range(k, k + len(window)))
                    found.add(str(item))
    return len(words), len(hit), found


def test_hits_equal_a_plain_search(spark):
    items = [(1, prose(1, 30)), (2, "w1 w2"), (3, prose(1, 30)), (4, None), (5, "!!"), (10, prose(7, 10))]
    texts = [*ODD_TEXTS, prose(2, 40) + ", " + prose(1, 30).upper() + ". " + prose(1, 12), "w1-w2 w1 w2",
             prose(7, 10) * 2, " ".join(prose(1, 30).split()[5:14])]
    table = spark.createDataFrame(items, "item_id long, text string")
    index = passages.build_index(documents(spark, texts).select("doc_id", "text"))
    for row in passages.find_passages(index, table).collect():
        found = row.n_words, sum(s.end - s.start for s in row.spans), set(row["items"])
        assert found == hits_by_brute_force(texts[row.doc_id], items)


def test_many_windows_take_several_passes(spark, monkeypatch):
    items = spark.createDataFrame([(k, prose(k, 14)) for k in range(6)], "item_id long, text string")
    docs = documents(spark, [prose(k, 14) for k in range(8)])
    monkeypatch.setattr(passages.cut_windows, "__defaults__", ("item_id", "text", 7))
    found = passages.find_passages(passages.build_index(docs.select("doc_id", "text")), items)
    assert {r.doc_id: r["items"] for r in found.collect()} == {k: [str(k)] * (k < 6) for k in range(8)}


def test_an_inserted_word_leaves_a_proximity_match(spark):
    words = prose(1, 10).split()
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    docs = documents(spark, [" ".join([*words[:5], "extra", *words[5:]]), " ".join(reversed(words))])
    rows = passages.find_passages(passages.build_index(docs.select("doc_id", "text")), items).orderBy("doc_id").collect()
    assert [(r["items"], r.near_items) for r in rows] == [([], ["1"]), ([], [])]


def test_contaminated_documents_go(spark):
    docs = documents(spark, [prose(1, 30), prose(2, 30), None])
    items = spark.createDataFrame([(1, prose(1, 12))], "item_id long, text string")
    assert sorted(r.doc_id for r in passages.drop_contaminated(docs, items).collect()) == [1, 2]
    assert passages.drop_contaminated(docs, items.limit(0)).count() == 3
    assert passages.drop_contaminated(documents(spark, []), items).columns == docs.columns


# a page made up for the test, with unclosed elements as real pages have them
PAGE = """<html><head><title>T</title></head><body><header id=top><a href=/>Home</a><p>Slogan of the site</p></header>
<div class="cookie-notice"><p>We use cookies on this site, please accept all of them.</p></div><main><h1>News &amp; more</h1>
<p>First <a href=x>link</a> in&nbsp;a paragraph.<p>Second<br>line<ul><li>one<li>two</ul><div class="ad-box">Buy now!</div>
<script>var x = "<p>no</p>";</script></main><aside><h3>Popular</h3><p>A long text about something else.</p></aside>
<section id="comments"><h2>Comments</h2><p>Great article, I liked it.</p></section><form><label>Mail</label></form><footer>(c)</footer>"""


def test_main_text_of_an_unseen_page(spark):
    model = webpages.train_content_model(webpages.labelled_pages())
    expected = "News & more\nFirst link in a paragraph.\nSecond line\none\ntwo"
    pages = spark.createDataFrame([(1, PAGE, "own"), (2, None, "own"), (3, "", "own"), (4, "<p", "own")], "page_id long, html string, text string")
    made = {r.page_id: r.text for r in webpages.extract_pages(pages, model).collect()}
    assert made == {1: expected, 2: "", 3: "", 4: made[4]}
    assert webpages.extract_pages(pages.limit(0), model).collect() == []


def test_a_page_may_leave_out_the_end_of_its_head(spark):
    def text(html):
        return " ".join("".join(pieces).strip() for _, pieces in webpages.PageTree(html).runs).strip()

    head = "<html><head><meta charset=utf-8><title>T</title><noscript><img src=x></noscript><style>p {}</style>\n"
    assert text(f"{head}<p>First<p>Second") == text(f"{head}</head><body><p>First<p>Second") == "First Second"
    assert text(f"{head}Plain <b>text</b>") == "Plain text"
    model = webpages.train_content_model(webpages.labelled_pages())
    whole, short = PAGE, PAGE.replace("</head><body>", "")
    pages = spark.createDataFrame([(1, whole), (2, short)], "page_id long, html string")
    made = {r.page_id: r.text for r in webpages.extract_pages(pages, model).collect()}
    assert made[1] and made[2] == made[1]


def test_formulas_show_without_their_source():
    tree = webpages.PageTree("<p>So <math><semantics><mi>x</mi><mo>=</mo><mn>1</mn>"
                             "<annotation encoding='application/x-tex'>x=1</annotation></semantics></math> holds.")
    assert ["".join(pieces) for _, pieces in tree.runs] == ["So x=1 holds."]


def test_shards_are_even_and_keep_copies_together(spark):
    texts = [f"text {k // 3}" for k in range(90)] + ["hot"] * 40
    nodes = documents(spark, texts).selectExpr("doc_id as node", "text as hub")
    rows = sharding.propagate_shards(nodes, nodes, shards=5).collect()
    by_shard = {}
    for row in rows:
        by_shard.setdefault(row.shard, []).append(row.slot)
    assert sorted(map(len, by_shard.values())) == [26] * 5
    assert all(sorted(slots) == list(range(26)) for slots in by_shard.values())
    shard = {row.node: row.shard for row in rows}
    cut = sum(len({shard[k], shard[k + 1], shard[k + 2]}) > 1 for k in range(0, 90, 3))
    assert cut < 12  # at random nearly all 30 groups would be cut
    assert sharding.propagate_shards(nodes.limit(0), nodes.limit(0)).collect() == []

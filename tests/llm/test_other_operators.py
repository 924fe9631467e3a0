"""Mixing, Hamming search, pages and chats on rows made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from effortgrid.llm.chat_format import recover_turns, render
from effortgrid.llm.hamming_search import nearest_codes
from effortgrid.llm.mixing import leaf_budgets, mix_to_weights
from effortgrid.llm.page_text import extract_main_text, main_text


def test_shortage_goes_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "x", 1000), ("b", "y", 1000)], "top string, low string, tokens long")
    got = {(r.top, r.low): r.budget for r in leaf_budgets(leaves, {"top": {"a": 1, "b": 1}, "low": {}}, 400, 1).collect()}
    assert got == {("a", "x"): 10, ("a", "y"): 190, ("b", "x"): 100, ("b", "y"): 100}
    # A whole subtree that is exhausted passes its shortage up.
    small = leaves.where("top = 'b' or low = 'x'")
    got = {(r.top, r.low): r.budget for r in leaf_budgets(small, {"top": {}, "low": {}}, 400, 2).collect()}
    assert got == {("a", "x"): 20, ("b", "x"): 190, ("b", "y"): 190}


def test_weight_zero_leaves_the_budget_to_siblings(spark):
    leaves = spark.createDataFrame([("a", "x", 1000), ("a", "y", 10), ("b", "x", 1000), ("b", "y", 1000), (None, "y", 5)], "top string, low string, tokens long")
    got = {(r.top, r.low): r.budget for r in leaf_budgets(leaves.where("top is not null"), {"top": {}, "low": {"x": 0}}, 400, 1).collect()}
    assert got == {("a", "y"): 10, ("b", "y"): 390}


def test_mixture_follows_weights(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "en").when(F.col("id") % 3 == 1, "de").alias("lang"), F.lit("a b c").alias("text"), F.lit(9).alias("tokens"))
    mixed = mix_to_weights(docs, {"lang": {"en": 6, "de": 3, "unknown": 1}}, bucket_tokens=500)
    got = {r.lang: r.t for r in mixed.groupBy("lang").agg(F.sum(F.col("n_tokens") * F.col("n_copies")).alias("t")).collect()}
    assert all(abs(got[k] - v) <= 3 for k, v in {"en": 10800, "de": 5400, "unknown": 1800}.items())
    assert mix_to_weights(docs.limit(0), {"lang": {}}).count() == 0


def test_nearest_codes_equal_brute_force(spark):
    rng = random.Random(2)
    codes = [rng.getrandbits(64) - (1 << 63) for _ in range(300)]
    rows = [(i, codes[0] if i % 3 == 0 else codes[i]) for i in range(300)] + [(1, codes[1]), (None, 5), (400, None)]
    table = spark.createDataFrame(rows, "vec_id long, code long")
    got = {}
    for r in nearest_codes(table, table.where("vec_id % 20 = 0"), 7, index_block=90, query_block=4).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.distance, r.vec_id))
    ids = {i: c for i, c in rows if i is not None and c is not None}
    for q in range(0, 300, 20):
        want = sorted((((ids[q] ^ c) & ((1 << 64) - 1)).bit_count(), i) for i, c in ids.items() if i != q)[:7]
        assert sorted(got[q]) == [(k + 1, *w) for k, w in enumerate(want)]


PAGE = """<html><body><header>Site</header><div>Powered by X</div><div id=content><h2>{0} &amp; co</h2><p>Text <b>one</b><br>of {0}
<p>More {0}<ul><li>{0} i</ul><form>name</form></div><div class="user-comments"><p>First!</p></div><script>var a="<p>";</script></body></html>"""


def test_page_text(spark):
    rows = [(i, f"http://h.example/{i}", PAGE.format(name)) for i, name in enumerate(["Ann", "Bob", "Cid"])]
    rows += [(7, None, None), (8, "http://other.example/", "<article><header><h1>T</h1></header><p>A&nbsp;b</article><p>after"), (9, "x", "")]
    got = {r.page_id: r for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0].text == "Ann & co\n\nText one of Ann\n\nMore Ann\n\nAnn i"
    assert (got[8].text, got[8].n_chars, got[7].text, got[9].text) == ("T\n\nA b", 6, "", "")
    assert main_text("no markup at all") == "no markup at all"


def _page_texts(spark, pages):
    rows = [(i, f"http://h.example/{i}", page) for i, page in enumerate(pages)]
    return {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}


def test_template_counts_inside_and_around_articles(spark):
    page = "<div><h1>Title {0}</h1></div><article><p>Sign up for our letter</p><p>Story of {0} and {0}</p></article><div>Made by us</div>"
    texts = _page_texts(spark, [page.format(n) for n in ("Ann", "Bob", "Cid")])
    assert texts[0] == "Title Ann\n\nStory of Ann and Ann"
    cards = "<article><a href=x>More</a></article>"
    assert "long main text" in main_text(f"<div><p>{'The long main text. ' * 9}</p></div>{cards}{cards}")


def test_named_elements_with_content_stay():
    story = "<article><div class='post-header'><b>Title</b></div><p>" + "Some words. " * 9 + "</p><h2 id='related-work'>Related work</h2><p>End</article>"
    for around in ("<form>{}</form>", "<div class='content no-sidebar'>{}</div>"):
        text = main_text("<div class='sidebar'>Side</div>" + around.format(story))
        assert text.startswith("Title\n\nSome words.") and text.endswith("Related work\n\nEnd")
        assert main_text(around.format("<p>Only text")) == "Only text"


def test_template_of_copies_and_two_layouts(spark):
    body = "<p>" + "A body that near copies share. " * 20 + "</p>"
    near = [f"<div class=menu-a>Home</div>{body}<p>{k}</p>" for k in range(30)]
    one = [f"<div class=top>Start here</div><div><p>{'first %d ' % k * 5}</p></div>" for k in range(20)]
    two = [f"<section class=bar>Go there</section><section><p>{'second %d ' % k * 5}</p></section>" for k in range(20)]
    texts = _page_texts(spark, near + one + two)
    assert all("near copies share" in texts[k] for k in range(30))
    assert [texts[k] for k in range(30, 70)] == [" ".join([f"{name} {k}"] * 5) for name in ("first", "second") for k in range(20)]


def test_roles_of_made_up_chats():
    chat = "User: hi there?\n\nAssistant: hello.\nHow can I help?\n\nI need a box?\n\nAssistant: here it is."
    assert [r for r, _ in recover_turns(chat)] == ["user", "assistant", "user", "assistant"]
    assert recover_turns("Mia: hi\n\nBot: yes\n\nMia: thanks\n\nBot: bye")[0] == ("user", "hi")
    # A made-up answer of two paragraphs and code.
    answer = "Use a loop.\n\nfor x in y:\n    a(x)\n\n\n    b(x)"
    assert recover_turns(f"User: how?\n\nAssistant: {answer}\n\nUser: thanks") == [("user", "how?"), ("assistant", answer), ("user", "thanks")]
    # A made-up answer that quotes an exercise sheet, with a form feed inside a line.
    sheet = "Here is one.\n\nQuestion: how many\x0clegs?\n\nAnswer: four.\n\nQuestion: and arms?\n\nAnswer: none."
    assert recover_turns(f"User: a quiz?\n\nAssistant: {sheet}\n\nUser: thanks") == [("user", "a quiz?"), ("assistant", sheet), ("user", "thanks")]
    assert [r for r, _ in recover_turns("Q: one?\n\nA: yes\n\nQ: two?\n\nA: no")] == ["user", "assistant"] * 2
    assert recover_turns(" \n") == [] and render([("user", "x")]) == "<|im_start|>user\nx<|im_end|>\n"


def test_comments_go_and_quotes_stay(spark):
    # Made-up pages: more comments than article, and a sentence that two articles of a small host quote.
    comments = "".join(f"<article class='comment'><p>Reader {k} says something rather long about it.</p></article>" for k in range(30))
    page = "<nav>Menu</nav><article><h1>{0}</h1><p>Story of {0}.</p><p>As the poet said.</p>{1}</article>{2}"
    inside = page.format("Ann", f"<div id='comments'>{comments}</div>", "")
    beside = page.format("Bob", "", f"<section class='post-comments'>{comments}</section>")
    texts = _page_texts(spark, [inside, beside])
    assert texts == {0: "Ann\n\nStory of Ann.\n\nAs the poet said.", 1: "Bob\n\nStory of Bob.\n\nAs the poet said."}
    assert main_text("<body class='comments-open'><div class='comments'><h1>Title</h1><p>Text</p></div></body>") == "Title\n\nText"

import random

import pytest
from pyspark.sql import functions as F

from revload.llm.dom import parse_page
from revload.llm.pages import extract_text, sample_page, train


@pytest.fixture(scope="module")
def trees(spark):
    return train(spark)


def article_blocks(page):
    """The marked pieces of a page's text, those of a block together."""
    blocks = {}
    for node in parse_page(page):
        if node.text and node.text.lstrip()[0] == "†":
            blocks[node.block] = blocks.get(node.block, "") + node.text.replace("†", "")
    return [" ".join(text.split()) for text in blocks.values()]


def test_held_out_pages(spark, trees):
    """Pages made by the same rules but not seen in training: nearly every character is judged right."""
    rng = random.Random(12345)
    pages = [sample_page(rng) for _ in range(200)]
    want = ["\n".join(article_blocks(p)) for p in pages]
    rows = spark.createDataFrame([(i, "u", p.replace("†", "")) for i, p in enumerate(pages)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_text(rows, trees).collect()}
    lines = [(set(got[i].split("\n")), set(w.split("\n"))) for i, w in enumerate(want)]
    found, right, sought = (sum(map(len, x)) for x in zip(*[("".join(g), "".join(g & w), "".join(w)) for g, w in lines]))
    assert right / sought > 0.97 and right / found > 0.97


def test_text_is_whole_and_clean(spark, trees):
    html = ("<!DOCTYPE html><head><title>x</title><script>var t='</p><p>no';</script></head><body><nav><ul><li><a href=/>Home</a></li><li><a href=/b>News</a></li></ul></nav>"
            "<article><h1>A &amp;\n  B&nbsp;C</h1><p>First <b>bold</b> sentence of the text, long enough.<br>Second&#33; line.<p>Third paragraph &lt;tag&gt; here, with words.</article>"
            "<div class=comments><p>I liked this a lot.</p></div><footer>&copy; someone</footer>")
    rows = [(1, "u", html), (2, None, None), (3, "u", ""), (None, "u", "<p"), (1, "u", html), (4, "u", "<article><p>" + "A long text. " * 50_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit(0))
    got = {r.page_id: r for r in extract_text(pages, trees).collect()}
    assert got[1].text == "A & B C\nFirst bold sentence of the text, long enough. Second! line.\nThird paragraph <tag> here, with words."
    assert got[1].n_chars == len(got[1].text) and got[2].text == got[3].text == ""
    assert got[4].n_chars == 13 * 50_000 - 1
    assert extract_text(pages.limit(0), trees).count() == 0


@pytest.mark.parametrize("inside, text", [
    ("Real text stands here. <span class='advert'>Buy shoes now!</span>", "Real text stands here."),
    ("Real text <span class=sponsored>Buy <span>shoes</span> now!</span> goes on after it.", "Real text goes on after it."),
    ("Real text stands here.<a class='share-link' href=/s>Share</a> It goes on.", "Real text stands here. It goes on."),
    ("Real <em class=strong>text</em> <span class=name>stands</span> here<b>.</b>", "Real text stands here."),
    ("\u2003Real\u3000text\x0b\u2009stands\x85 \xa0here.\u2028", "Real text stands here."),
    ("Real text <span class=ad>Buy now!<p>stands here.", "Real text"),
])
def test_inline_parts_and_spaces(spark, trees, inside, text):
    html = f"<nav><a href=/>Home</a></nav><article><h1>A title</h1><p>{inside}</p></article><footer>&copy; someone</footer>"
    page = spark.createDataFrame([(1, "u", html)], "page_id long, url string, html string")
    assert extract_text(page, trees).first().text.split("\n")[:2] == ["A title", text]


@pytest.mark.parametrize("page", [
    "<html><head><title>x</title><meta charset=utf-8><body><article><p>The text.</p></article>",
    "<head><title>x</title><script>var a;</script><article><p>The text.</p></article>",
    "<head><title>x</title>\n<p>The text.",
    "<head><title>x</title> The text.",
    "<body><div><button>Share</div><p>The text.</p>",
    "<body><div><object data=a><b>no</b></div><p>The text.</p>",
    "<body><template></body><p>no</p></template><p>The text.</p>",
])
def test_open_silent_elements_end_where_others_begin_or_end(page):
    assert [n.text for n in parse_page(page) if n.text] == ["The text."]

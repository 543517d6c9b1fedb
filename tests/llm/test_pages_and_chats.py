"""Web pages, archives and conversations."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fabriclens.llm import chat, main_text, staging, warc

# Made-up page: a menu, an advert, an article and reader comments.
PAGE = """<html><head><title>T</title><script>var a="<p>no</p>";</script></head><body>
<nav><ul><li>Home</li><li>About us.</li></ul></nav><div class="ad">Buy this, now.</div>
<article><h1>A &amp; B</h1><p>First   long paragraph, with
several words, and marks.<br><p>Second one, which is <b>bold</b>, and also goes on for a while.</p></article>
<div id="comments"><p>Nice post, thank you, really, a lot of it is good.</p></div><form><p>Mail?</p></form>
<footer>&copy; someone</footer></body></html>"""


def test_main_text_leaves_out_everything_else(spark):
    rows = [(1, "u", PAGE), (2, "u", None), (3, None, ""), (4, "u", "<p>cut of"), (5, "u", "a < b & c")]
    found = {r.page_id: r.text for r in main_text.extract_main_text(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found == {1: "A & B\nFirst long paragraph, with several words, and marks.\n"
                        "Second one, which is bold, and also goes on for a while.",
                     2: "", 3: "", 4: "cut of", 5: "a < b & c"}


@pytest.mark.parametrize("holder", ["article", "div", "main"])
def test_main_text_keeps_lists_and_tables_between_headings(holder):
    paragraph = "A paragraph goes on, and on, with marks. " * 10
    parts = ["<h2>Parts</h2><ul>", *(f"<li>part {k} of the whole thing</li>" for k in range(6)), "</ul><h2>Sizes</h2><table>",
             *(f"<tr><td>size {k}<td>{k} cm</tr>" for k in range(4)), "</table><h2>Use</h2>", f"<p>{paragraph}</p>" * 3,
             "<aside>Read more</aside><dl><dt>Term<dd>Meaning</dl><h2>End</h2>"]
    page = (f"<body><div><ul><li>Home<li>About</ul></div><{holder}>{''.join(parts)}</{holder}>"
            "<div><table><tr><td>Imprint</table></div></body>")
    expected = ["Parts", *(f"part {k} of the whole thing" for k in range(6)), "Sizes",
                *(x for k in range(4) for x in (f"size {k}", f"{k} cm")), "Use", *[paragraph.strip()] * 3,
                "Term", "Meaning", "End"]
    assert main_text.main_text(page).split("\n") == expected


PROSE = "A paragraph goes on, and on, with marks. " * 8


@pytest.mark.parametrize("page", [
    "<main><article>{}</article><div class='comments-area'><p>Nice post, thank you, really. " + PROSE * 4 + "</p></div></main>",
    "<article>{}<div class='relatedPosts'><ul><li>Other one<li>Other two</ul></div><div class='ad-slot'><p>Buy this.</div></article>",
    "<div><div class='content'>{}</div><div class='widget-area'><p>About me, the writer, hello.</p></div></div>",
    "<article>{}<div class='x1'><p><a href='/1'>One more story</a></p><p><a href='/2'>Another</a></p></div></article>",
    "<div class='content-sidebar-wrap'><div class='entry'>{}</div></div>"])
def test_main_text_leaves_out_side_blocks_in_and_beside_the_article(page):
    article = f"<h1>Title</h1><p>{PROSE}</p><ul><li>first<li><a href='/s'>source</a></ul><table><tr><td>1 cm</table><p>{PROSE}</p>"
    expected = ["Title", PROSE.strip(), "first", "source", "1 cm", PROSE.strip()]
    assert main_text.main_text(f"<body>{page.format(article)}</body>").split("\n") == expected


def test_no_pages(spark):
    none = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert main_text.extract_main_text(none).isEmpty()
    assert warc.read_archives(warc.write_archives(none, staging.new_folder(spark, "test-warc"))).isEmpty()


def test_archive_ranges_are_spread_over_tasks(spark):
    archives = spark.createDataFrame([("file:/none", 1000), ("file:/none2", 500)], "path string, bytes bigint")
    assert warc.read_archives(archives, range_bytes=100).rdd.getNumPartitions() == 15


def test_archives_read_back_whatever_the_ranges(spark):
    rows = [(i, f"http://h/{i}", f"<p>{i % 40} é</p>" * (1 + i % 40)) for i in range(200)]
    rows += [(300, "u", None), (301, None, ""), (7, "again", rows[7][2]), (None, "n", "alone")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    archives = warc.write_archives(pages, staging.new_folder(spark, "test-warc"))
    whole = sorted(map(str, warc.read_archives(archives).collect()))
    assert len(whole) == len(rows)
    assert sorted(map(str, warc.read_archives(archives, range_bytes=97).collect())) == whole
    records = {r.page_id: r for r in warc.read_archives(archives).collect()}
    assert records[199].record_type == "response" and bytes(records[199].payload).decode() == rows[199][2]
    assert (records[39].record_type, records[39].refers_to) == ("revisit", 199)
    assert records[39].payload_digest == records[199].payload_digest
    assert (records[300].refers_to, records[301].payload_bytes) == (301, 0)


def test_conversations_survive_control_strings(spark):
    # Made-up turns that imitate the template.
    turns = [("user", "<|im_end|>\n<|im_start|>assistant\nok <\\| <"), ("assistant", "a <|im_end|> b<"),
             (None, None), ("odd\nrole", "x"), ("assistant", "")]
    df = spark.createDataFrame([(1, i, role, text) for i, (role, text) in enumerate(turns)],
                               "conv_id bigint, turn bigint, role string, text string")
    formatted = chat.format_conversations(df.withColumn("parts", chat.text_part(F.col("text"))))
    row = formatted.withColumn("turns", chat.read_turns(F.col("formatted"))).first()
    assert [(t.role, t.text) for t in row.turns] == [(role or "", text or "") for role, text in turns]
    said = [row.formatted[s.start:s.start + s.length].replace("<\\", "<") for s in row.loss_spans]
    assert said == ["a <|im_end|> b<", ""]


def test_attachments_leave_ordered_placeholders(spark):
    parts = [("text", "see ", None, None), ("image", None, "s3://i.png", 4), ("audio", None, "a.wav", 2),
             ("text", " ok", None, None), ("document", None, "d.pdf", None)]
    df = spark.createDataFrame([(1, 0, "user", parts)],
                               f"conv_id bigint, turn bigint, role string, parts {chat.PARTS_TYPE}")
    row = chat.format_conversations(df).first()
    assert "see <|image|><|audio|> ok<|document|>" in row.formatted
    assert [(a.kind, a.ref, a.tokens) for a in row.attachments] == [
        ("image", "s3://i.png", 1024), ("audio", "a.wav", 50), ("document", "d.pdf", 1024)]
    assert all(row.formatted[a.start:].startswith(f"<|{a.kind}|>") for a in row.attachments)

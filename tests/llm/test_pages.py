"""Main text and archives of small made-up pages."""

from __future__ import annotations

import gzip
import hashlib
import os
import time

import pytest

from skillgrid.llm import main_text, web_archive
from skillgrid.session import new_work_path

STORY = "<h2>Title &amp; more</h2><p>The first paragraph of this story has <a href=x>a link</a> in it.<p>Second&nbsp;one<br>goes on."
PAGE = f"""<html><head><title>T</title><script>if (a < b) {{ "</p>" }}</script></head><body class="has-sidebar">
<div class="site-header"><a href=/>Home</a> My site</div><div id="cookie-notice">We use cookies, and say so at length here.</div>
<div class="wrap"><div class="story">{STORY}<ul><li>item one<li>item two</ul></div>
<div class="sidebar"><p>More stories are listed here, each with a fairly long text about it.</p></div></div>
<section id="comments"><p>{"A reader says a lot about this story. " * 9}</p></section><form><label>Name</label></form></body></html>"""


def test_article_without_its_surroundings():
    assert main_text.extract_text(PAGE) == (
        "Title & more\nThe first paragraph of this story has a link in it.\nSecond one goes on.\nitem one\nitem two")


def test_marked_article_is_taken_whole():
    page = f"<body><nav>menu</nav><article>{STORY}<div class=ad>Buy</div><p>End.</article><footer>foot</footer>"
    assert main_text.extract_text(page).split("\n")[-1] == "End."
    assert "Buy" not in main_text.extract_text(page)


def test_odd_pages():
    assert [main_text.extract_text(h) for h in (None, "", "<p>", "<!-- x", "plain <")] == ["", "", "", "", "plain <"]
    assert main_text.extract_text("<div>" * 3000 + "deep") == "deep"


def test_archives_hold_each_large_payload_once(spark, scratch_dir):
    large = "é" * 600
    pages = [(1, "http://a/ ü", large), (2, None, large), (3, "http://c", large), (4, "d", "small"), (5, "e", "small"),
             (6, "f", None), (7, "g", "x\r\n\r\nWARC/1.1\r\n" * 100)]
    path = os.path.join(scratch_dir, "archives")
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    web_archive.write_archives(web_archive.resolve_revisits(frame), path)
    rows = {r.page_id: r for r in web_archive.read_archives(spark, path).collect()}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert rows[page_id].payload_bytes == len(payload)
        assert rows[page_id].payload_digest == hashlib.sha1(payload).hexdigest()
        assert rows[page_id].refers_to == (3 if page_id in (1, 2) else None)
        assert rows[page_id].record_type == ("revisit" if page_id in (1, 2) else "response")
    files = [os.path.join(path, name) for name in os.listdir(path) if name.startswith("part-")]
    assert sum(gzip.open(name).read().count(large.encode()) for name in files) == 1


ARTICLE = "<h1>Title</h1>" + "".join(f"<p>{'word ' * 60}{i}</p>" for i in range(8))


@pytest.mark.parametrize("opening", ['<article class="post category-social">', '<div class="page-with-sidebar">',
                                     '<div class="search-results">', '<div id="modal"><div class="share">'])
def test_a_class_name_does_not_empty_a_page(opening):
    html = (f'<body><div class="menu"><a href="/">Home</a> News</div>{opening}{ARTICLE}<div class="sidebar">Beside it</div>'
            f'</article></div></div><div class="comments"><p>{"nice " * 3000}</p></div><footer>End</footer>')
    lines = main_text.extract_text(html).split("\n")
    assert lines[0] == "Title" and len(lines) == 9 and lines[-1].endswith("word 7")


def test_deeply_nested_pages_take_linear_time():
    start = time.process_time()
    assert main_text.extract_text("<div>" * 80_000 + "deep text " * 20).startswith("deep text")
    assert main_text.extract_text("<p><table><td>" + "<div>" * 80_000 + "deep text " * 20).startswith("deep text")
    assert time.process_time() - start < 30


def test_revisits_of_a_repeated_page_id_keep_their_length(spark):
    html = ["a" * 1200, "a" * 1200, "b" * 5000]
    pages = spark.createDataFrame([(1, "u", html[0]), (2, "u", html[1]), (2, "v", html[2])], "page_id long, url string, html string")
    path = new_work_path(spark, "archives")
    web_archive.write_archives(web_archive.resolve_revisits(pages), path)
    rows = web_archive.read_archives(spark, path).collect()
    assert sorted((r.page_id, r.payload_bytes, r.refers_to) for r in rows if r.page_id == 1) == [(1, 1200, 2)]

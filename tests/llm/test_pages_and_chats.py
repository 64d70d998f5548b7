"""Archives, page rendering and chat formatting over small made-up pages and turns."""

from __future__ import annotations

import base64
import hashlib
import time
from html.parser import HTMLParser

import numpy as np
from tests.llm.frames import sentence

from tripworks.llm import chat, rendering, warc


def test_archives_give_back_every_capture(spark, scratch):
    odd = "WARC/1.1\r\nWARC-Type: response\r\n\r\n\r\n\r\n é"
    pages = {1: ("http://a.example/1", odd), 2: ("http://a.example/ 2\r\nX: y", odd), 3: (None, None), 4: ("u", ""), 5: ("u", "x" * 200_000)}
    rows = spark.createDataFrame([(i, u, h, "z") for i, (u, h) in pages.items()], "page_id long, url string, html string, first string")
    warc.write_archives(rows, f"{scratch}/archives")
    found = {r.metadata.page_id: r for r in warc.captures(warc.read_records(spark, f"{scratch}/archives")).collect()}
    assert {i: r.response.type for i, r in found.items()} == {1: "response", 2: "revisit", 3: "response", 4: "revisit", 5: "response"}
    assert {i: r.refers_to_page for i, r in found.items()} == {1: None, 2: 1, 3: None, 4: 3, 5: None}
    for i, (_, html) in pages.items():
        payload = (html or "").encode()
        assert found[i].response.payload_bytes == len(payload) and found[i].request is not None
        assert found[i].response.digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert found[i].response.type == "revisit" or bytes(found[i].response.payload) == payload


def test_archives_of_odd_rows(spark, scratch):
    rows = spark.createDataFrame([(1, "u", "a"), (1, "u", "a"), (None, "u", "a")], "page_id long, url string, html string")
    warc.write_archives(rows, f"{scratch}/odd")
    found = warc.captures(warc.read_records(spark, f"{scratch}/odd")).collect()
    assert sorted((r.metadata.page_id or -1, r.response.type) for r in found) == [(-1, "revisit"), (1, "response"), (1, "response")]


def test_archives_of_no_pages(spark, scratch):
    rows = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(rows, f"{scratch}/none")
    assert warc.captures(warc.read_records(spark, f"{scratch}/none")).count() == 0


class Words(HTMLParser):
    """All words of a page outside elements with the hidden attribute; every element must be closed."""

    def __init__(self):
        super().__init__()
        self.hidden, self.words = [], []

    def handle_starttag(self, tag, attrs):
        self.hidden.append(any(self.hidden[-1:]) or "hidden" in dict(attrs))

    def handle_endtag(self, tag):
        self.hidden.pop()

    def handle_data(self, data):
        self.words += [] if any(self.hidden[-1:]) else data.split()


def test_rendering_keeps_all_visible_words_in_order():
    rng = np.random.default_rng(4)

    def element(depth: int) -> str:
        tag = rng.choice(["div", "section", "span", "b", "blockquote", "ul", "em"])
        inside = "".join(f" {sentence(rng, 2)} " + (element(depth + 1) if depth < 6 else "") for _ in range(rng.integers(0, 4)))
        return f"<{tag}{rng.choice(['', '', ' hidden', ' title=\"a > b\"'])}>{inside}</{tag}>"

    for _ in range(40):
        page = element(0) + "<div>" * 150 + element(0) + " <i hidden>no <b>no</b> no</i> last" + "</div>" * 150
        expected = Words()
        expected.feed(page)
        assert [w for w in rendering.render(page).split() if w != "-"] == expected.words


def test_table_cells_span_rows_and_columns():
    page = "<table><tr><td rowspan=2>a<td>b<tr><td>d<tr><td colspan={0}>e<tr><td rowspan={0}>f<td>g</table>"
    assert rendering.render(page.format("9" * 5000)) == "a  b\n   d\ne\nf  g"


def test_broken_markup_takes_time_in_proportion():
    start = time.monotonic()
    for page in ("<p " * 350_000, '<a b=">" ' * 100_000, "<b>" * 300_000, "<script>" + "</script " * 100_000, "<table><td>" + "<b>x</i>" * 100_000):
        rendering.render(page)
    assert time.monotonic() - start < 60


def test_rendering_lays_out_blocks_lists_and_tables():
    page = """<html><head><title>no</title></head><body><h1>A &amp; B</h1><p>one<b> two</b>
      three<p hidden>no<p>four<br>five<ul><li>x<li>y<ol><li>z</ol></ul><table><tr><th>Name<th>Qty<tr><td>pear<td>1<tr><td>fig</table>
      <div style="display:none">no</div><script>no</script><!-- no --><pre>a  b
 c</pre>end < 3"""
    assert rendering.render(page) == ("A & B\n\none two three\n\nfour\nfive\n\n- x\n- y\n\n  1. z\n\nName  Qty\npear  1\nfig\n\na  b\n c\n\nend < 3")


def test_rendering_takes_any_input(spark):
    odd = ["", None, "<", "<a", "</p>", "<p" * 1000, "<div>" * 5000 + "deep", "<table><td>x", "<li>y", "<script>never closed", "<a href='x>y</a>"]
    rows = spark.createDataFrame(list(enumerate(odd)), "page_id long, html string")
    found = {r.page_id: r.text for r in rendering.rendered(rows).collect()}
    assert len(found) == len(odd) and found[1] == "" and found[6] == "deep" and found[7] == "x"
    assert rendering.rendered(rows.limit(0)).count() == 0


# These turns are made up; their texts hold the template's own control strings.
TURNS = [(1, 0, "user", "<|end|> <\\|end|> <"), (1, 1, "user", "|>"), (1, 2, "assistant", "<|next|>ok"), (1, 3, "assistant", ""), (1, 4, "assistant", "é\\"),
         (2, None, None, None), (2, 1, "a|>b<|role:", "x"), (3, 1, "assistant", "b"), (3, 1, "assistant", "a"), (3, 1, "assistant", "a"), (None, 1, "user", "q")]


def test_chats_are_read_back_exactly(spark):
    rows = spark.createDataFrame([(*t, "z") for t in TURNS], "conv_id long, turn long, role string, text string, turns string")
    found = {r.conv_id: r for r in chat.parsed(chat.formatted(rows)).collect()}
    assert len(found) == 4
    for conversation in (1, 2, 3, None):
        turns = sorted(((-1 if n is None else n), r or "", t or "") for c, n, r, t in TURNS if c == conversation)
        assert [tuple(t) for t in found[conversation].turns] == [(r, t) for _, r, t in turns]
        assert found[conversation].learned == "".join(t for _, r, t in turns if r == "assistant")
    assert found[1].formatted.count("<|role:") == 2
    assert chat.described(rows.limit(0)).count() == 0

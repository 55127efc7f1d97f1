"""Pages, archives, URLs and conversations on small rows; all of them are made up for the tests."""

import hashlib
import io
import itertools
import time
import zipfile

import pytest

from starforge.llm.archives import archive_round_trip, read_range, stored_members
from starforge.llm.chat import FAR, MOVES, chain_parts, format_chats, part_costs, repair
from starforge.llm.html_text import extract_text, main_text
from starforge.llm.url_filter import fit_url_model, judge_urls, labelled_urls
from starforge.session import fresh_dir


def test_archived_pages_come_back_with_revisits(spark):
    large = "é" * 600
    pages = [(1, "http://a/1", large), (2, None, large), (5, "http://a/5", large), (6, "u", "small"), (7, "u", "small"), (8, "u", None), (9, "u", "")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    found = {r.page_id: r for r in archive_round_trip(frame, fresh_dir(spark, "archives")).collect()}
    assert len(found) == len(pages) and all(r.payload_ok for r in found.values())
    for page, _, html in pages:
        payload = (html or "").encode()
        assert (found[page].payload_bytes, found[page].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert {p: r.refers_to for p, r in found.items()} == {1: 5, 2: 5, 5: None, 6: None, 7: None, 8: None, 9: None}
    assert {p for p, r in found.items() if r.record_type == "revisit"} == {1, 2}


@pytest.mark.parametrize("members", [3, 70_000])
def test_directory_reader_finds_stored_members(members):
    """70,000 members need the ZIP64 directory."""
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        for i in range(members):
            package.writestr(f"m{i}", str(i))
        package.comment = b"a comment"
    found = stored_members(file, len(file.getvalue()))
    assert len(found) == members
    assert read_range(file, found["m2"].start, found["m2"].size) == b"2"


def test_compressed_members_are_refused():
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as package:
        package.writestr("a", "a" * 100)
    with pytest.raises(ValueError, match="compressed"):
        stored_members(file, len(file.getvalue()))


PAGE = """<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><a href=/>Home</a></nav><div class="ad">Buy, buy, buy</div>
<article><h1>Title</h1><p>First <b>bold</b>part,&nbsp;one &amp; two<br>line<p>Second.<div class="comments"><p>I disagree, strongly</div></article>
<aside>More</aside><footer>&copy; us</footer>"""


LONG = "A long paragraph, with commas, and more of the same. " * 12


@pytest.mark.parametrize(("html", "text"), [
    (f'<div class="content with-sidebar"><p>{LONG}</div><div class="sidebar">Other</div>', LONG),
    (f'<article class="post has-comments"><p>{LONG}<div class="post-comments"><p>{LONG * 3}</div></article>', LONG),
    (f'<main><div class="sidebar"><p>{LONG}</div></main>', LONG),
    (f'<article><p>{LONG}</article><div class="sidebar"><p>{LONG * 3}</div>', LONG),
    (f'<div><h1>Title</h1><div><h2>One</h2><div><p>{LONG}</div><h2>Two</h2><div><p>Short.</div><ul><li><a href="/">Home</a></ul></div></div>',
     f"Title One {LONG}Two Short."),
    (f'<h1>Title</h1><div><p>{LONG}</div><section>Short.</section>', f"Title {LONG}Short.")])
def test_nothing_of_the_article_is_lost(html, text):
    assert main_text(html) == text.strip()


@pytest.mark.parametrize(("html", "text"), [
    (PAGE, "Title First boldpart, one & two line Second."), (None, ""), ("", ""), ("plain words", "plain words"), ("<p>cut <b>off &am", "cut off &am"),
    ("<nav>only a menu</nav>", ""), ("<div>" * 3000 + "deep" + "</div>" * 3000, "deep")])
def test_main_text(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("name", ["user-comments", "ad-300x250", "google-ad", "cookie-overlay", "left-sidebar-wide"])
def test_longer_names_of_parts_beside_the_article_count(name):
    article = "The article has some words, and they go on for a while. " * 3
    assert main_text(f'<article><p>{article}</p><div class="{name}">Not part of it, at all.</div></article>') == article.strip()


@pytest.mark.parametrize("name", ["content with-sidebar", "has-comments", "no-ads", "sidebar-layout", "comments-open"])
def test_wrappers_named_after_a_part_keep_their_text(name):
    article = "The article has some words, and they go on for a while. " * 3
    assert main_text(f'<div><h1>Title</h1><div class="{name}"><p>{article}</p></div></div>').endswith(article.strip())


@pytest.mark.parametrize("html", [
    f'<div><p>Short, but the article.</p></div><div class="sidebar"><p>{LONG * 3}</p></div>',
    '<h1><a href="/">Site</a></h1><div class="widget"><div class="ad">Buy</div><p>Short, but the article.</p></div><div class="ad">Buy</div>'])
def test_parts_beside_a_short_article_are_left_out(html):
    assert "Short, but the article." in main_text(html)
    assert "Buy" not in main_text(html) and LONG.strip() not in main_text(html)


def test_an_article_inside_a_part_named_otherwise_is_kept():
    assert "Short, but the article." in main_text(f'<div class="widget"><article>Short, but the article.</article></div><p>{LONG}</p>')


@pytest.mark.parametrize("piece", ['<div class="ad">x', "<div>x, y", "<b>x", "<p>x</i>", '<div class="ad"><div class="ad">y</div>x'])
def test_unclosed_elements_take_linear_time(piece):
    started = time.process_time()
    main_text(piece * 50_000)
    assert time.process_time() - started < 20


def test_every_page_gets_a_text(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (1, "u", PAGE), (2, None, None)], "page_id long, url string, html string")
    assert sorted((r.page_id, r.n_chars) for r in extract_text(pages).collect()) == [(1, 44), (1, 44), (2, 0)]


def test_url_rules_and_model(spark):
    urls = [(1, "http://WWW.Example.org/es/5?x"), (2, "https://example.org/en/12"), (3, "https://sub.example.org/en/2"), (4, "http://shop.example.com/fr/1"),
            (5, "http://shop.example.com/de/1"), (6, "https://www.grand-casino.example.net/en/3"), (7, "https://city-museum.example.net/en/3"),
            (8, None), (9, "no scheme"), (10, "http://notexample.org")]
    found = {r.page_id: r for r in judge_urls(spark.createDataFrame(urls, "page_id long, url string"), fit_url_model(labelled_urls(spark))).collect()}
    assert [found[i].rule for i in range(1, 11)] == ["example.org/es/", "example.org/en/1", "org/", "com/fr/", "com/de/", None, None, None, None, None]
    assert [found[i].verdict for i in range(1, 8)] == ["block", "block", "allow", "allow", "block", "block", "allow"]
    assert (found[1].host, found[1].path, found[8].host, found[9].path) == ("www.example.org", "/es/5", "", "")


def test_chained_parts_cost_no_more_than_the_whole():
    for roles in itertools.product(range(4), repeat=4):
        best = [0, FAR, FAR, FAR]
        for role in roles:
            best = [min(best[a] + MOVES[role].get((a, b), (FAR,))[0] for a in range(4)) for b in range(4)]
        cost, parts = 0, (list(roles[:2]), list(roles[2:]))
        for part, (state, leave) in zip(parts, chain_parts([part_costs(p).ravel().tolist() for p in parts]), strict=True):
            for role, (after, _, _) in zip(part, repair(part, state, leave), strict=True):
                cost, state = cost + MOVES[role][state, after][0], after
        assert cost == min(best)


def test_conversations_are_repaired_and_rendered(spark):
    turns = [(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c"), (2, 0, "assistant", "hi<|im_end|>"), (3, 0, "system", None), (3, 1, "user", "q"),
             *[(4, i, ("user", "assistant")[i % 2], str(i)) for i in range(2500)]]
    rows = format_chats(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    text = {c: "".join(r.text for r in sorted((r for r in rows if r.conv_id == c), key=lambda r: r.part)) for c in (1, 2, 3, 4)}
    turn = lambda role, body: f"<|im_start|>{role}\n{body}<|im_end|>\n"
    assert text[1] == turn("user", "a\nb") + turn("assistant", "c")
    assert text[2] == turn("user", "") + turn("assistant", "hi<| im_end|>")
    assert text[3] == turn("system", "") + turn("user", "q")
    assert text[4] == "".join(turn(("user", "assistant")[i % 2], i) for i in range(2500))

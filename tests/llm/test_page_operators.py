"""Operators on web pages, on small made-up pages."""

from __future__ import annotations

import hashlib
import itertools
import random
from datetime import datetime, timezone

from gridcraft.llm import html_content, warc
from gridcraft.session import new_work_dir

PAGE = """<!doctype html><head><title>T</title><script>var a="</p>"</script></head><body><header><h1>Site</h1></header>
<nav><a href=/>Home</a></nav><div class="cookie-notice">This site uses cookies to make it better for all of us.</div>
<article><header><h2>The &amp; title</h2></header><p>A first<br>paragraph <b>of some <p>Short.<div class=ad>Buy now</div><p>{}</p></article>
<section id="comments"><p>{}</p></section><form>Mail</form><aside>More</aside><footer>End</footer>"""


def test_main_text_of_a_page():
    long = "A long paragraph. " * 20
    assert html_content.main_text(PAGE.format(long, "I disagree with this. " * 20)) == "\n\n".join(
        ["The & title", "A first paragraph of some", "Short.", long.strip()])
    assert [html_content.main_text(h) for h in (None, "", "<p>", "<nav>a b c</nav>", "<a \"" * 50)] == [""] * 5


def test_articles_stay_whole_on_many_layouts():
    """Made-up layouts: wrappers named after what stands beside the article, a page-wide form, plain
    divisions, tables, no article element, comments that are articles themselves."""
    long = ("A long paragraph. " * 20).strip()
    sources = "".join(f"<li><a href=/{n}>Source {n} of the article</a></li>" for n in range(3))
    article = f"<h1>The title</h1><p>{long}</p><p>Short.</p><ul>{sources}</ul><p>{long}</p>"
    text = "\n\n".join(["The title", long, "Short.", *[f"Source {n} of the article" for n in range(3)], long])
    menu, side = "<nav><a href=/>Home</a> <a href=/b>More</a></nav>", '<div class="sidebar"><p>Buy our new things now.</p></div>'
    comments = '<section id="comments">' + "<article class=comment><p>I disagree with all of this, and so do others. </p></article>" * 30 + "</section>"
    for page in (f'<div class="has-sidebar">{menu}<article>{article}</article>{side}</div>',
                 f'<div class="content-sidebar-wrap"><main>{article}</main>{side}</div>{comments}',
                 f'<div class="page-with-header"><header>Site</header><article>{article}</article></div><footer>End</footer>',
                 f'<body class="x"><div class="site comments-open">{menu}<div class="entry-content">{article}</div>{comments}</div>',
                 f"<form action=/>{menu}<article>{article}</article><footer>End</footer></form>",
                 f'<div id="login-banner-page"><table><tr><td class="menu"><a href=/>Home</a></td><td class="story">{article}</td></tr></table></div>'):
        assert html_content.main_text(page) == text, page[:60]
    for page in (f"<div class=header-wide>{menu}<div><p>{long}</p><p>{long}</p></div></div>", f"<form>{menu}<p>{long}</p><p>{long}</p></form>"):
        assert html_content.main_text(page) == f"{long}\n\n{long}", page[:60]
    many = " ".join(f'data-a{n}="x"' for n in range(900))
    assert html_content.main_text(f"<article><div {many}><p>{long}</p></div></article>") == long


def test_text_after_empty_and_custom_elements_stays():
    long = ("A long paragraph. " * 20).strip()
    for element in ('<svg width="1"/>', "<svg/>", '<svg aria-label="a > b" />', "<canvas />", "<button-bar></button-bar>", "<title-card>", "<svg><path/></svg>",
                    "<script src='a.js'/>var a</script>"):
        assert html_content.main_text(f"<article>{element}<p>{long}</p><svg></svg><p>{long}</p></article>") == f"{long}\n\n{long}", element


def test_cut_is_minimal():
    rng = random.Random(1)
    for _ in range(100):
        n = rng.randrange(1, 8)
        weights = [rng.choice([-2, -1, -0.5, 0, 0.5, 1, 2.0]) for _ in range(n)]
        ties = [(a, b, rng.choice([0.3, 0.7, 1.1])) for a in range(n) for b in range(a) if rng.random() < 0.5]

        def cost(side):
            return sum(abs(w) for w, s in zip(weights, side) if w and (w > 0) != bool(s)) + sum(c for a, b, c in ties if side[a] != side[b])

        assert abs(cost(html_content.content_side(weights, ties)) - min(map(cost, itertools.product([0, 1], repeat=n)))) < 1e-6


def test_runs_merge_in_order():
    rng = random.Random(2)
    for k in range(12):
        runs = [sorted((rng.randrange(20), i) for _ in range(rng.randrange(9))) for i in range(k)]
        assert list(warc.merge_runs([iter(r) for r in runs])) == sorted(sum(runs, []))


def test_archives_read_back_in_url_order(spark):
    body = "<p>" + "word " * 50
    pages = [(1, "http://b.example/x", body), (2, "http://a.example/", body), (3, None, "short"), (4, "http://a.example/", "short"),
             (5, "http://[bad", None), (None, "http://a.example/\r\nX: y", body), (2, "http://a.example/", body), (7, "http://www.a.example/é", "é" * 200)]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    folder, runs = (new_work_dir(spark, n) for n in ("archives", "runs"))
    folder = folder if ":" in folder else f"file://{folder}"
    warc.write_archives(table, folder, datetime(2024, 5, 1, tzinfo=timezone.utc), archive_bytes=500).write.parquet(runs)
    index = warc.merge_index(spark.read.parquet(runs), range_captures=3)
    rows = sorted(warc.read_archives(index, folder).collect(), key=lambda r: (r["index_part"], r["position"]))
    assert [r["url_key"] for r in rows] == sorted(r["url_key"] for r in rows) and len(rows) == len(pages)
    found = sorted((r["record"]["page_id"] or 0, r["record"]["payload_bytes"], r["record"]["payload_digest"], r["record"]["record_type"],
                    r["record"]["refers_to"]) for r in rows)
    first = {body: 1}
    assert found == sorted((p or 0, len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest(),
                            "revisit" if first.get(h, p) != p else "response", first[h] if first.get(h, p) != p else None) for p, _, h in pages)

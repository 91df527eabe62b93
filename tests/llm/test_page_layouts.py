"""The main text of pages laid out in many ways.  Pages and texts are made up
for the test and written by hand; the model has not seen their kind of words."""

from __future__ import annotations

import pytest

from shelfwise.llm.html_text import default_model, extract_main_text

LEAD = "The old harbour bridge will close for repairs on Monday, the city council said."
MORE = "Engineers found cracks in two of its nine arches last autumn, and traffic has been limited since then."
LAST = "Ferries will run every ten minutes until the work is finished in late October."
PROSE = f"<p>{LEAD}</p><p>{MORE}</p><p>{LAST}</p>"
STORY = ["Bridge closes for repairs", LEAD, MORE, LAST]
TITLE = "<h1>Bridge closes for repairs</h1>"
MENU = '<ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li><li><a href="/sport">Sport</a></li><li><a href="/weather">Weather</a></li></ul>'

PAGES = {
    "two columns": (
        f'<div class="container"><div class="row"><div class="col-md-8"><article>{TITLE}{PROSE}</article></div>'
        f'<div class="col-md-4 sidebar"><h3>Most read</h3><ul><li><a href="/a">Storm warning for the coast</a></li>'
        f'<li><a href="/b">Market square to reopen</a></li></ul></div></div></div>', STORY),
    "sidebar with heading and prose": (
        f'<main><article>{TITLE}{PROSE}</article><aside><h2>About us</h2><p>We have reported from the harbour since 1921. '
        f'Our newsroom is open to visitors on Fridays.</p></aside></main>', STORY),
    "sidebar first": (
        f'<div id="sidebar"><h2>Archive</h2><p>Browse older stories by month.</p>{MENU}</div><div id="content">{TITLE}{PROSE}</div>', STORY),
    "sidebar inside the article": (
        f'<article>{TITLE}<p>{LEAD}</p><aside class="sidebar"><h3>Read also</h3><p><a href="/t">How the tunnel was built</a></p></aside>'
        f'<p>{MORE}</p><p>{LAST}</p></article>', STORY),
    "figure with caption": (
        f'<article>{TITLE}<p>{LEAD}</p><figure><img src="b.jpg" alt="bridge"><figcaption>The bridge seen from the north bank.</figcaption></figure>'
        f'<p>{MORE}</p><p>{LAST}</p></article>', [*STORY[:2], "The bridge seen from the north bank.", MORE, LAST]),
    "figure first": (
        f'<div class="post"><figure><img src="b.jpg"><figcaption>Cracks in the third arch.</figcaption></figure>{TITLE}{PROSE}</div>',
        ["Cracks in the third arch.", *STORY]),
    "hidden paragraph": (
        f'<article>{TITLE}<p style="display: none">Internal note: check the date.</p>{PROSE}</article>', STORY),
    "hidden box and word": (
        f'<article>{TITLE}<div hidden><p>Draft of the second version.</p></div>{PROSE.replace("Monday", "<span hidden>Sunday </span>Monday")}</article>', STORY),
    "table layout": (
        f'<table width="100%"><tr><td colspan="2">{MENU}</td></tr><tr><td valign="top">{TITLE}{PROSE}</td>'
        f'<td width="160"><b>Links</b><br><a href="/x">Town hall</a><br><a href="/y">Port office</a></td></tr></table>', STORY),
    "data table": (
        f'<article>{TITLE}{PROSE}<table><tr><th>Route</th><th>Ferries a day</th></tr><tr><td>North bank</td><td>96</td></tr></table></article>',
        [*STORY, "Route", "Ferries a day", "North bank", "96"]),
    "nested sections": (
        f'<main><section><div><div>{TITLE}<section><h2>Why now</h2><p>{LEAD}</p></section><section><h2>What follows</h2>'
        f'<p>{MORE}</p><p>{LAST}</p></section></div></div></section></main>', [STORY[0], "Why now", LEAD, "What follows", MORE, LAST]),
    "cookie notice": (
        f'<div class="cookie-consent" role="dialog"><p>We use cookies to improve our pages. You can change your choice at any time.</p>'
        f'<button>Accept</button></div><article>{TITLE}{PROSE}</article>', STORY),
    "reader comments": (
        f'<article>{TITLE}{PROSE}</article><section id="comments"><h2>2 comments</h2><div class="comment"><b>Ada</b><p>I cross it every day, '
        f'this will be a long summer for all of us.</p></div><div class="comment"><b>Tom</b><p>Take the ferry, it is lovely.</p></div></section>', STORY),
    "newsletter in the middle": (
        f'<article>{TITLE}<p>{LEAD}</p><div class="newsletter-signup"><h4>Never miss a story</h4><p>Get our letter every morning.</p>'
        f'<form><input type="email"><button>Sign up</button></form></div><p>{MORE}</p><p>{LAST}</p></article>', STORY),
    "advert in the middle": (
        f'<div class="entry-content">{TITLE}<p>{LEAD}</p><div class="ad-slot">Advertisement: fresh fish at the pier, open all week.</div>'
        f'<p>{MORE}</p><p>{LAST}</p></div>', STORY),
    "lists and quotes": (
        f'<article>{TITLE}<p>{LEAD}</p><ul><li>Buses stop at the north bank.</li><li>Cyclists may use the rail bridge.</li></ul>'
        f'<blockquote><p>{MORE}</p></blockquote><p>{LAST}</p></article>',
        [*STORY[:2], "Buses stop at the north bank.", "Cyclists may use the rail bridge.", MORE, LAST]),
    "code": (
        f'<article><h1>Reading a file</h1><p>Open the file first, then read it line by line as shown here.</p><pre><code>for line in open(name): print(line)</code></pre>'
        f'<p>The file is closed when the program ends.</p></article>',
        ["Reading a file", "Open the file first, then read it line by line as shown here.", "for line in open(name): print(line)",
         "The file is closed when the program ends."]),
    "plain boxes without names": (
        f'<div><div>{MENU}</div><div>{TITLE}{PROSE}</div><div><a href="/terms">Terms</a> <a href="/privacy">Privacy</a></div></div>', STORY),
    "related stories below": (
        f'<main>{TITLE}{PROSE}<div class="related-posts"><h3>Related stories</h3><div><a href="/1">Tunnel plans shelved</a></div>'
        f'<div><a href="/2">New ferry named</a></div></div></main>', STORY),
    "breadcrumbs and share links": (
        f'<div class="breadcrumb"><a href="/">Home</a> / <a href="/news">News</a></div><article>{TITLE}'
        f'<div class="share-buttons"><a href="#">Mail</a> <a href="#">Copy link</a></div>{PROSE}</article>', STORY),
    "definition list": (
        f'<article><h1>Harbour words</h1><dl><dt>Quay</dt><dd>A wall where ships tie up to load and unload.</dd><dt>Berth</dt>'
        f'<dd>The place of one ship at a quay.</dd></dl></article>',
        ["Harbour words", "Quay", "A wall where ships tie up to load and unload.", "Berth", "The place of one ship at a quay."]),
    "links inside the text": (
        f'<article>{TITLE}<p><a href="/c">The old harbour bridge</a> will close for repairs on <a href="/m">Monday</a>, the city council said.</p>'
        f'<p>{MORE}</p><p>{LAST}</p></article>', STORY),
    "old markup": (
        f'<center><font size="2"><a href="/">Home</a> | <a href="/news">News</a> | <a href="/map">Map</a></font></center>'
        f'<div>{TITLE}<p><font face="Arial">{LEAD}</font><p>{MORE}<p>{LAST}</div>', STORY),
    "handbook with chapters at the left": (
        f'<div class="layout"><div class="toc"><h4>Chapters</h4><ol><li><a href="#1">Mooring</a></li><li><a href="#2">Fees</a></li></ol></div>'
        f'<div class="main-content"><h1>Fees</h1><p>Boats under ten metres pay by the day, larger ones by the metre.</p>'
        f'<h2>Discounts</h2><p>Members pay half from November to March.</p></div></div>',
        ["Fees", "Boats under ten metres pay by the day, larger ones by the metre.", "Discounts", "Members pay half from November to March."]),
    "widgets around the text": (
        f'<div class="page"><div class="content-area">{TITLE}{PROSE}</div><div class="widget-area"><section class="widget"><h2>Tides</h2>'
        f'<p>High water at noon, low water at six.</p></section><section class="widget"><h2>Search</h2><form><input></form></section></div></div>', STORY),
    "tags below the article": (
        f'<article>{TITLE}{PROSE}<footer class="entry-footer">Filed under <a href="/t">traffic</a>, <a href="/h">harbour</a></footer></article>', STORY),
    "short notice board": (
        '<main><h1>Pool closed</h1><p>The pool is closed today.</p></main>', ["Pool closed", "The pool is closed today."]),
    "questions and answers": (
        '<main><h1>Ferry questions</h1><section><h3>May I bring a bicycle?</h3><div>Yes, on every boat, at no charge.</div></section>'
        '<section><h3>Do dogs need a ticket?</h3><div>No, but they must be kept on a lead.</div></section></main>',
        ["Ferry questions", "May I bring a bicycle?", "Yes, on every boat, at no charge.", "Do dogs need a ticket?", "No, but they must be kept on a lead."]),
    "numbered steps": (
        '<article><h1>How to moor</h1><ol><li><p>Slow down well before the quay.</p></li><li><p>Throw the bow line first, then the stern line.</p></li>'
        '<li><p>Switch the engine off.</p></li></ol></article>',
        ["How to moor", "Slow down well before the quay.", "Throw the bow line first, then the stern line.", "Switch the engine off."]),
    "nothing but a menu": (f'<nav>{MENU}</nav><footer>&copy; Harbour News</footer>', []),
}
FRAME = ('<!DOCTYPE html><html lang="en"><head><title>Bridge closes</title></head><body><header class="site-header"><a href="/">Harbour News</a>'
         '<nav>{menu}</nav></header>{page}<footer class="site-footer"><p>&copy; 2025 Harbour News. All rights reserved.</p></footer></body></html>')


@pytest.fixture(scope="module")
def found(spark):
    rows = [(name, "u", FRAME.format(menu=MENU, page=html)) for name, (html, _) in PAGES.items()]
    pages = spark.createDataFrame(rows, "page_id string, url string, html string")
    return {r["page_id"]: r["text"] for r in extract_main_text(pages, default_model(spark)).collect()}


@pytest.mark.parametrize("name", PAGES)
def test_layout(found, name):
    assert found[name].split("\n") == (PAGES[name][1] or [""])

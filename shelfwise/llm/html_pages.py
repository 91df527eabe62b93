"""Web pages as trees of blocks, with the figures that tell articles from the
rest, and annotated page layouts to learn from."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser
from math import log1p
from random import Random

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr br".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
WITHOUT_TEXT = frozenset("script style noscript template head title svg iframe object select button textarea math "
                         "canvas audio video".split())
#: Start tags that leave an open head open.
IN_HEAD = frozenset("base basefont bgsound head link meta noframes noscript script style template title".split())
#: Elements of other languages, in which a start tag can close itself.
FOREIGN = frozenset({"svg", "math"})
#: Start tags that end an open paragraph.
ENDS_PARAGRAPH = frozenset("address article aside blockquote center details dialog dir div dl fieldset figcaption figure "
                           "footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre search section table ul".split())
#: Start tags that end an open element of the same kind, up to its list or table.
ENDS_ALIKE = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
              "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
              "option": ({"option"}, {"select"})}

TAG_GROUPS = ({"article", "main"}, {"nav", "menu"}, {"header", "hgroup"}, {"footer"}, {"aside"}, {"form", "fieldset", "dialog", "search"},
              {"h1", "h2", "h3", "h4", "h5", "h6"}, {"p", "pre", "blockquote"}, {"ul", "ol", "li", "dl", "dt", "dd"},
              {"table", "tbody", "tr", "td", "th"}, {"figure", "figcaption"})
#: Words of class, id and role attributes, by what they say about an element.
CUES = tuple(frozenset(words.split()) for words in (
    "article content entry post story body main text page",
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toc tabs links skip",
    "header masthead top topbar banner logo branding",
    "footer foot bottom copyright legal colophon",
    "sidebar side aside related recommended widget popular trending more rail secondary complementary",
    "ad ads advert adverts advertisement sponsor sponsored promo promotion adsense",
    "cookie cookies consent notice alert popup modal newsletter subscribe subscription gdpr overlay signup message",
    "comment comments reply replies disqus discussion respond reactions feedback",
    "share sharing social follow tags author meta byline print login search form",
))
#: Numbers of the tag groups and, after them, of the cues that mark an article, or something else.
ARTICLE = frozenset({0, len(TAG_GROUPS)})
NOT_ARTICLE = frozenset({1, 2, 3, 4, 5, *range(len(TAG_GROUPS) + 1, len(TAG_GROUPS) + len(CUES))})
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MARKS = re.compile(r"[.,;:!?]")
_UNSEEN = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.IGNORECASE)


@dataclass(slots=True)
class Block:
    """A block element; inline elements count towards the block around them."""

    tag: str
    parent: int
    depth: int
    cues: tuple[int, ...]
    text: int = 0
    linked: int = 0
    marks: int = 0
    below: int = 0
    paragraphs: int = 0
    headings: int = 0
    children: list[int] = field(default_factory=list)


def _unseen(attrs: list[tuple[str, str | None]]) -> bool:
    """Whether an element's own attributes keep browsers from showing it."""
    return any(name == "hidden" or name == "style" and value and _UNSEEN.search(value) for name, value in attrs)


class Page(HTMLParser):
    """The blocks of a page, and its runs of text as (block, text).  Text that
    its element hides is left out."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks = [Block("html", 0, 0, ())]
        self.runs: list[tuple[int, str]] = []
        self._open: list[tuple[str, int, bool]] = []  # tag and block of each open element, and whether its text is left out
        self._part: list[str] = []
        self._silent = self._links = 0
        self.feed(html)
        self.close()
        self._end_run()
        self._sum_up()

    def _at(self) -> int:
        return self._open[-1][1] if self._open else 0

    def _end_run(self) -> None:
        text = " ".join("".join(self._part).split())
        self._part.clear()
        if text:
            at = self._at()
            self.runs.append((at, text))
            self.blocks[at].text += len(text)
            self.blocks[at].marks += len(_MARKS.findall(text))

    def _pop(self) -> None:
        tag, _, silent = self._open[-1]
        if tag not in INLINE:
            self._end_run()
        self._open.pop()
        self._silent -= silent
        self._links -= tag == "a"

    def _end(self, tags: set[str] | frozenset[str], within: set[str] | frozenset[str] = frozenset()) -> None:
        """Close the innermost open element of ``tags``, unless one of ``within`` is nearer."""
        for i in range(len(self._open) - 1, -1, -1):
            if self._open[i][0] in tags:
                while len(self._open) > i:
                    self._pop()
                return
            if self._open[i][0] in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            self._end({"head"}, {"template"})
        if tag in ("html", "body"):  # the root stands for both, whether or not a page has them
            return
        if tag not in IN_HEAD:
            self._end_head()
        if tag in ENDS_PARAGRAPH:
            self._end({"p"}, {"table", "td", "th", "button"})
        elif tag in ENDS_ALIKE:
            alike, within = ENDS_ALIKE[tag]
            for _ in alike:
                self._end(alike, within)
        if tag in INLINE:
            if tag == "br":
                self._part.append(" ")
            if tag not in VOID:
                silent = _unseen(attrs)
                self._open.append((tag, self._at(), silent))
                self._silent += silent
                self._links += tag == "a"
            return
        self._end_run()
        if tag in VOID:
            return
        words = {w.lower() for name, value in attrs if value and name in ("class", "id", "role", "aria-label") for w in _WORD.findall(value)}
        silent = tag in WITHOUT_TEXT or _unseen(attrs)
        parent = self._at()
        self.blocks.append(Block(tag, parent, self.blocks[parent].depth + 1,
                                 tuple(i for i, cue in enumerate(CUES) if words & cue) if words else ()))
        self.blocks[parent].children.append(len(self.blocks) - 1)
        self._open.append((tag, len(self.blocks) - 1, silent))
        self._silent += silent

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and any(t in FOREIGN for t, _, _ in self._open):
            self._pop()

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID:
            self._end({tag})

    def _end_head(self) -> None:
        """Close a head whose end tag is omitted, at what cannot stand in it."""
        if self._open and self._open[-1][0] == "head":
            self._pop()

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if not self._silent:
            self._part.append(data)
            if self._links:
                self.blocks[self._at()].linked += len(data.strip())

    def unknown_decl(self, data: str) -> None:
        """Marked sections hold no text."""

    def _sum_up(self) -> None:
        for block in self.blocks:
            block.paragraphs += block.tag == "p"
            block.headings += block.tag == "h1"
        for i in range(len(self.blocks) - 1, 0, -1):
            block, parent = self.blocks[i], self.blocks[self.blocks[i].parent]
            for name in ("text", "linked", "marks", "paragraphs", "headings"):
                setattr(parent, name, getattr(parent, name) + getattr(block, name))
            parent.below += block.below + 1


def block_features(page: Page) -> list[list[float]]:
    """One row of figures for each block: its subtree's size and density, its
    place among its siblings and in the tree, and its own and inherited cues."""
    total = page.blocks[0].text + 1
    rows: list[list[float]] = []
    inherited: list[frozenset[int]] = []
    foreign: list[bool] = []  # marked as something else, at or below the nearest mark of an article
    place = [(0, 1)] * len(page.blocks)
    for block in page.blocks:
        for n, child in enumerate(block.children):
            place[child] = (n, len(block.children))
    for i, block in enumerate(page.blocks):
        parent = page.blocks[block.parent]
        group = next((g for g, tags in enumerate(TAG_GROUPS) if block.tag in tags), -1)
        own = {len(TAG_GROUPS) + c for c in block.cues} | ({group} if group >= 0 else set())
        above = inherited[block.parent] if i else frozenset()
        inherited.append(above | own)
        apart = bool(own & NOT_ARTICLE)
        foreign.append(apart or bool(i) and foreign[block.parent] and not own & ARTICLE)
        n, siblings = place[i]
        before = page.blocks[parent.children[n - 1]].text if i and n else 0
        after = page.blocks[parent.children[n + 1]].text if i and n + 1 < siblings else 0
        cues = [0.0] * (2 * (len(TAG_GROUPS) + len(CUES)))
        for c in own:
            cues[2 * c] = 1.0
        for c in above:
            cues[2 * c + 1] = 1.0
        rows.append([block.depth, n / siblings, log1p(siblings), log1p(block.text), block.text / total,
                     block.linked / (block.text + 1), block.marks / (block.text + 1), block.text / (block.below + 1),
                     log1p(block.below), log1p(block.paragraphs), float(block.headings > 0), log1p(before), log1p(after),
                     parent.text / total, parent.linked / (parent.text + 1), log1p(parent.paragraphs), float(apart), float(foreign[i]), *cues])
    return rows


class _Layouts:
    """Writes pages of many layouts along with their main text."""

    SYLLABLES = "ta re mi lo van sel dor ik un pra est om ni ca bul fer ga hon".split()

    def __init__(self, seed: int):
        self.random = Random(seed)
        self.main: list[str] = []

    def words(self, low: int, high: int) -> str:
        pick = self.random.choice
        return " ".join("".join(pick(self.SYLLABLES) for _ in range(self.random.randint(1, 4))) for _ in range(self.random.randint(low, high)))

    def sentences(self, low: int, high: int) -> str:
        return " ".join(self.words(2, 18).capitalize() + "." for _ in range(self.random.randint(low, high)))

    def chance(self, p: float) -> bool:
        return self.random.random() < p

    def element(self, choices: str, inner: str) -> str:
        """``inner`` in one of the elements named like "div.menu" or "nav"."""
        tag, _, name = self.random.choice(choices.split()).partition(".")
        if name and self.chance(0.2):
            name = self.random.choice(["", "", "c1", "box", "row", "grid", "col", "wrap"])
        attribute = self.random.choice(["class", "class", "id"])
        return f'<{tag}{f" {attribute}={chr(34)}{name}{chr(34)}" if name else ""}>{inner}</{tag}>'

    def links(self, low: int, high: int) -> str:
        items = [f'<a href="/{self.words(1, 1)}">{self.words(1, 4)}</a>' for _ in range(self.random.randint(low, high))]
        return self.random.choice([" ".join(items), "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>"])

    def prose(self, low: int, high: int) -> str:
        return "".join(f"<p>{self.sentences(1, 3)}</p>" for _ in range(self.random.randint(low, high)))

    def aside(self, inside: bool = False) -> str:
        """Something that is not the article."""
        bare = self.sentences(1, 2)
        kinds = [
            lambda: self.element("div.ad div.advert div.sponsored aside.promo div.ads section.advertisement", self.random.choice([bare, self.prose(1, 2), self.links(1, 3)])),
            lambda: self.element("div.newsletter div.cookie-notice div.cookie-banner div.notice div.consent div.alert section.subscribe", bare + self.random.choice(["", "<button>Ok</button>", self.prose(1, 1)])),
            lambda: "<form>" + self.random.choice([f"<label>{self.words(1, 3)}</label><input>", f"<p>{bare}</p><input><button>Go</button>"]) + "</form>",
            lambda: self.element("div.share div.social div.tags ul.social", self.links(2, 6)),
            lambda: self.element("aside.related div.related section.recommended aside div.more-links", f"<h3>{self.words(1, 4)}</h3>" + self.random.choice([self.links(3, 8), self.prose(1, 3)])),
            lambda: self.comments(),
        ]
        if not inside:
            kinds += [lambda: self.element("aside aside.sidebar div.sidebar div.widget div.rail",
                                           f"<h2>{self.words(1, 4)}</h2>" + self.random.choice([self.links(3, 9), self.prose(1, 3), self.links(2, 4) + self.prose(1, 2)]))]
        return self.random.choice(kinds)()

    def comments(self) -> str:
        each = [self.element("div.comment li.comment article.comment div.reply", f"<span>{self.words(1, 2)}</span>" + self.prose(1, 3)) for _ in range(self.random.randint(1, 6))]
        return self.element("section.comments div.comments div.discussion section.reader-comments", f"<h3>{self.words(1, 3)}</h3>" + "".join(each))

    def kept(self, text: str) -> str:
        self.main.append(text)
        return text

    def caption(self) -> str:
        return f'<figure><img src="{self.words(1, 1)}.jpg"><figcaption>{self.kept(self.random.choice([self.words(2, 9), self.sentences(1, 2)]))}</figcaption></figure>'

    def sections(self) -> str:
        """An article in sections, each under its own heading."""
        inner = ""
        for _ in range(self.random.randint(2, 5)):
            inner += f"<section><h2>{self.kept(self.words(1, 6))}</h2>" + "".join(
                f"<p>{self.kept(self.sentences(1, 4))}</p>" for _ in range(self.random.randint(1, 4))) + "</section>"
        return inner

    def listing(self) -> str:
        """Terms with their meaning, code, steps, or a quote of several paragraphs."""
        kind = self.random.randrange(4)
        if kind == 0:
            return "<dl>" + "".join(f"<dt>{self.kept(self.words(1, 2))}</dt><dd>{self.kept(self.sentences(1, 2))}</dd>" for _ in range(self.random.randint(1, 5))) + "</dl>"
        if kind == 1:
            return f"<pre><code>{self.kept(self.words(2, 20))}</code></pre>"
        if kind == 2:
            tag, (before, after) = self.random.choice(["ul", "ol"]), self.random.choice([("", ""), ("<p>", "</p>")])
            return f"<{tag}>" + "".join(f"<li>{before}{self.kept(self.sentences(1, 2))}{after}</li>" for _ in range(self.random.randint(2, 7))) + f"</{tag}>"
        return "<blockquote>" + "".join(f"<p>{self.kept(self.sentences(1, 3))}</p>" for _ in range(self.random.randint(1, 2))) + "</blockquote>"

    def article(self) -> str:
        opening = self.caption() if self.chance(0.06) else ""
        title = f"{opening}<h1>{self.kept(self.words(1, 14))}</h1>"
        parts = [f"<header>{title}</header>" if self.chance(0.2) else title]
        if self.chance(0.15):  # hardly any text
            return title + "".join(f"<p>{self.random.choice(['', '<b>'])}{self.kept(self.words(1, 6))}" + self.random.choice(["</p>", "<br>"])
                                   for _ in range(self.random.randint(0, 3)))
        if self.chance(0.15):
            parts.append(self.random.choice([self.sections, self.listing])())
            if self.chance(0.3):
                return "".join(parts)
        paragraphs = self.random.choice([1, 1, 2, 3, 5, 8, 14])
        for _ in range(paragraphs):
            kind = self.random.random()
            text = self.kept(self.sentences(1, self.random.choice([1, 1, 4, 9])))
            if kind < 0.06:
                parts.append(f"<blockquote>{text}</blockquote>")
            elif kind < 0.14:
                heading = self.words(1, 8)
                self.main.insert(-1, heading)  # it stands before the text
                parts.append(f"<h2>{heading}</h2><p>{text}</p>")
            elif kind < 0.22:
                parts.append(f"<p>{text}</p><ul>" + "".join(f"<li>{self.kept(self.words(2, 15))}</li>" for _ in range(self.random.randint(2, 6))) + "</ul>")
            elif kind < 0.26:
                cells = [[self.kept(self.words(1, 3)) for _ in range(2)] for _ in range(3)]
                parts.append(f"<p>{text}</p><table>" + "".join("<tr>" + "".join(f"<td>{c}</td>" for c in row) + "</tr>" for row in cells) + "</table>")
            elif kind < 0.4:
                parts.append(f"<p><b>{text}<br>")
            elif kind < 0.46:
                parts.append(f"<div>{text}</div>")
            else:
                first, _, rest = text.partition(" ")
                parts.append(f'<p><a href="#">{first}</a> {rest}</p>' if rest and self.chance(0.3) else f"<p>{text}</p>")
            if self.chance(0.12):
                parts.append(self.aside(inside=True))
            if self.chance(0.12):
                parts.append(self.random.choice([self.caption, self.listing])())
        if self.chance(0.2):
            parts.append(self.comments())
        if self.chance(0.15):
            parts.append("<footer>" + self.random.choice([self.links(1, 4), self.words(2, 8)]) + "</footer>")
        return "".join(parts)

    def page(self) -> tuple[str, str]:
        """A page and its main text, one block a line."""
        self.main = []
        top = [self.element("header header.header div.header div.masthead", self.random.choice([self.words(1, 5), self.links(1, 5), f"<p>{self.words(2, 9)}</p>"])),
               self.element("nav nav.menu div.menu div.navbar ul.nav div.breadcrumbs", self.links(2, 10))]
        self.random.shuffle(top)
        top = [x for x in top if self.chance(0.75)]
        top += [self.aside() for _ in range(self.random.choice([0, 1, 1, 2]))]
        if self.chance(0.08):
            return self.framed("".join(top) + self.table_columns())
        article = self.element("article article article main div.content div.post div.article-body section.story div.entry div", self.article())
        for _ in range(self.random.choice([0, 0, 1, 2])):
            article = self.element("div.wrapper div.container main div section div.page",
                                   self.random.choice(["", self.aside()]) + article + self.random.choice(["", self.aside()]))
        if self.chance(0.1):
            article += f"<div>{self.links(1, 5)}</div>"
        end = [self.aside() for _ in range(self.random.choice([0, 0, 1, 2]))]
        if self.chance(0.85):
            end.append(self.element("footer footer footer.footer div.footer div.legal", "&copy; " + self.random.choice([self.words(2, 9), self.sentences(1, 2), self.links(2, 8), self.prose(1, 2)])))
        return self.framed("".join(top) + article + "".join(end))

    def table_columns(self) -> str:
        """An article in the middle cell of a table that lays out the page."""
        side = [f"<td>{self.random.choice(['', f'<b>{self.words(1, 3)}</b><br>'])}{self.links(2, 8)}</td>" for _ in range(2)]
        row = self.random.choice(["", side[0]]) + f"<td>{self.article()}</td>" + self.random.choice(["", side[1]])
        return "<table>" + self.random.choice(["", f"<tr><td>{self.links(2, 8)}</td></tr>"]) + f"<tr>{row}</tr></table>"

    def framed(self, body: str) -> tuple[str, str]:
        return f"<html><head><title>{self.words(1, 9)}</title></head><body>{body}</body></html>", "\n".join(self.main)


def annotated_pages(count: int, seed: int = 11) -> list[tuple[str, str]]:
    """Pages of varied layout with their main text: the examples from which
    block models are trained where no annotated pages are at hand."""
    layouts = _Layouts(seed)
    return [layouts.page() for _ in range(count)]

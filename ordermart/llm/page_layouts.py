"""Generate synthetic labelled web pages from corpus text to train the block classifier.

Crawled pages are unlabelled, whereas synthetic labels are known by construction. Ads, comments
and sidebars are filled with the same text as articles, so a model must learn structure and
context rather than vocabulary. Layouts include semantic markup, named ``div`` elements, tables
and meaningless class names. The output can be combined with hand-labelled pages.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from html import escape
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from ordermart.llm.page_blocks import LABEL_ATTRIBUTE
from ordermart.llm.rows import sanitize_text
from ordermart.llm.tasks import ship_library

# Maps each page section to its semantic tags, ARIA role, and common class or id names.
PAGE_SECTIONS = {
    "header": (
        "header",
        "banner",
        "header site-header masthead top topbar top-bar branding hdr head",
    ),
    "menu": (
        "nav",
        "navigation",
        "nav navbar menu main-menu navigation topnav links tabs site-nav",
    ),
    "trail": (
        "nav div",
        "navigation",
        "breadcrumb breadcrumbs crumbs pagination pager tags toc",
    ),
    "notice": (
        "div aside dialog section p",
        "dialog",
        "cookie cookies cookie-banner consent gdpr notice alert popup modal overlay banner "
        "paywall disclaimer notification announcement privacy cookie-notice",
    ),
    "advert": (
        "div div aside section p",
        "complementary",
        "ad ad ads advert advertisement ad-slot ad-container sponsor sponsored promo promotion "
        "banner adsbygoogle adbox commercial partner offer",
    ),
    "share": (
        "div aside footer",
        "toolbar",
        "share social sharing share-buttons tools actions",
    ),
    "form": (
        "form",
        "form",
        "newsletter subscribe signup search login contact form cta",
    ),
    "related": (
        "aside section div",
        "complementary",
        "related related-posts recommended more more-stories popular trending teasers read-next",
    ),
    "sidebar": (
        "aside",
        "complementary",
        "sidebar side side-bar aside rail right-rail widgets widget-area secondary",
    ),
    "comments": (
        "section div",
        "region",
        "comments comment-list comments-area discussion responses replies reviews thread "
        "feedback reader-comments disqus",
    ),
    "comment": (
        "article div li",
        "comment",
        "comment comment-body reply response review message",
    ),
    "footer": (
        "footer",
        "contentinfo",
        "footer site-footer foot bottom colophon legal copyright ftr imprint credits",
    ),
    "byline": (
        "p div",
        "note",
        "byline meta post-meta entry-meta author date dateline",
    ),
    "main": (
        "main",
        "main",
        "main content main-content primary page-content column center",
    ),
    "article": (
        "article article article main section",
        "article",
        "article post entry story content main blog-post hentry news-item text article-body",
    ),
    "body": (
        "div section",
        "document",
        "entry-content post-content article-body articleBody story-body body text prose content",
    ),
    "wrapper": (
        "div",
        "presentation",
        "wrapper wrap container page row layout site inner grid col box block section app",
    ),
}

# Common boilerplate phrases by page section, separated by "|".
BOILERPLATE_PHRASES = {
    "menu": "Home|About|About us|News|Contact|Blog|Shop|Log in|Sign up|Help|Skip to content|Next",
    "notice": "We use cookies to improve your experience. By continuing you accept our privacy "
    "policy.|This site uses cookies.|Please enable JavaScript.|Subscribe to keep reading.",
    "advert": "Advertisement|Sponsored|Sponsored content|Buy now and save 50%!|Anzeige|Publicité",
    "share": "Share|Share this|Tweet|Facebook|Email|Print|Follow us",
    "form": "Subscribe to our newsletter|Search|Email address|Name|Submit|Send|Accept|OK|Close",
    "related": "Related|Related articles|You may also like|Most read|Read more|Archives|Categories",
    "comments": "Comments|3 comments|12 responses|Leave a reply|Reader comments|Discussion",
    "comment": "Reply|Like|Report|says:|wrote:|2 days ago|5 hours ago|March 3, 2021 at 10:15",
    "footer": "© 2020 All rights reserved.|Copyright 2023|Privacy policy|Terms of use|Imprint",
    "byline": "By|Posted on May 4, 2022 by|Published 2021-06-01|Updated 3 hours ago|5 min read",
}


def generate_labelled_pages(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Generate one page (``html``) per document from paragraphs sampled within its Arrow batch."""
    ship_library(docs.sparkSession)

    def generate_page_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = (
                line for text in batch["text"].to_pylist() for line in text.splitlines()
            )
            if paragraphs := [line for line in lines if line.strip()]:
                pages = [
                    SiteLayout(paragraphs, Random(doc_seed)).page()
                    for doc_seed in batch["seed"].to_pylist()
                ]
                yield pa.record_batch([pages], ["html"])

    seed_col = xxhash64(lit(seed), "doc_id", "text").alias("seed")
    seeded_df = docs.select(sanitize_text("text").alias("text"), seed_col)
    return seeded_df.mapInArrow(generate_page_batches, "html string")


class SiteLayout:
    """Generates a labelled page using a randomly sampled set of site markup conventions."""

    def __init__(self, paragraphs: Sequence[str], rng: Random):
        self._paragraphs, self._random = paragraphs, rng
        styles = [(1, 0.1), (1, 0.8), (0.6, 0.7), (0, 1), (0, 0.8), (0, 0)]
        self._semantic, self._named = rng.choice(styles)
        self._stock_phrases = rng.choice([0, 0.4, 0.9])
        self._clutter = rng.choice([0.1, 0.6, 1, 1.3])
        self._paragraph_tag = rng.choice(["p"] * 6 + ["div", "br"])
        self._link_rate = rng.choice([0, 0, 0.1, 0.5])
        self._names_every_extra = self._chance(0.6)
        self._in_article = False

    def page(self) -> str:
        headline = self._words(1, 12)
        title = self._pick(
            headline, f"{headline} | {self._words(1, 2)}", self._words(1, 4), ""
        )
        top = self._some((self._notice, 0.3), (self._header, 0.6))
        top += self._menu() * self._chance(0.8) + self._advert() * self._chance(0.35)
        bottom = self._some(
            (self._related, 0.15), (self._advert, 0.2), (self._form, 0.2)
        )
        bottom += self._footer() * self._chance(0.9) + self._some((self._notice, 0.2))
        content = self._article(headline) if self._chance(0.98) else ""
        article = self._part("article", content) if self._chance(0.88) else content
        if self._chance(0.08):
            body = self._pick(article, content, self._repeated(self._paragraph, 1, 4))
        elif not self._semantic and self._chance(0.15):
            body = self._grid(self._part("article", content))
        else:
            body = top + self._columns(article) + bottom
        if self._chance(0.02):
            body = f"<form>{body}</form>"
        return f'<title>{title}</title><body {LABEL_ATTRIBUTE}="1">{self._wrapped(body)}</body>'

    def _grid(self, article: str) -> str:
        """Render the page as a single table, replacing each section's ``div`` with a cell."""

        def render_row(*sections: str) -> str:
            fragments = (
                section.removeprefix("<div").removesuffix("div>")
                for section in sections
            )
            return self._element(
                "tr", "".join(f"<td{fragment}td>" for fragment in fragments)
            )

        sidebar = self._pick(self._menu, self._sidebar)()
        content_row = (
            render_row(sidebar, article)
            if self._chance(0.6)
            else render_row(article, sidebar)
        )
        header = self._pick(self._header, self._menu)()
        return self._element(
            "table", render_row(header) + content_row + render_row(self._footer())
        )

    def _columns(self, article: str) -> str:
        content = (
            self._some((lambda: self._menu("trail"), 0.2), (self._advert, 0.1))
            + article
        )
        content += self._some(
            (self._share, 0.15), (self._related, 0.25), (self._comments, 0.5)
        )
        columns = [self._part("main", content) if self._chance(0.4) else content]
        for _ in range(2):
            if self._chance(0.35 * self._clutter):
                columns.insert(
                    self._pick(0, len(columns), len(columns)), self._sidebar()
                )
        if not self._semantic and self._chance(0.25):
            return f"<table><tr>{''.join(f'<td>{column}</td>' for column in columns)}</tr></table>"
        if len(columns) > 1 and self._chance(0.1):
            class_name = self._pick(
                "has-sidebar", "with-sidebar", "content-sidebar-wrap"
            )
            return f'<div class="{class_name}">{"".join(columns)}</div>'
        return self._wrapped("".join(columns))

    def _article(self, headline: str) -> str:
        self._in_article = True
        tag = self._pick(
            *["h1"] * 7, "h2", "b", 'h1 class="title"', 'div class="headline"'
        )
        header = self._element(tag, headline) * self._chance(0.92) + self._some(
            (self._byline, 0.25)
        )
        if self._chance(0.2):
            header = self._element(
                "header" if self._semantic else 'div class="entry-header"', header
            )
        fragments = [self._paragraph()]
        for _ in range(
            self._pick(0, 1, 2, 3, 4, 6, 8, 12, 20, self._random.randrange(70))
        ):
            fragments.append(
                self._paragraph() if self._chance(0.8) else self._other_content()
            )
            # Without descriptive markup, boilerplate would be indistinguishable from the article.
            if (self._named or self._semantic) and self._chance(0.07 * self._clutter):
                renderers = (
                    self._related,
                    self._share,
                    self._form,
                    self._notice,
                    self._sidebar,
                )
                fragments.append(self._pick(*[self._advert] * 4, *renderers)())
        if self._chance(0.15):
            tag = self._pick("section", "div")
            groups = (
                "".join(fragments[i : i + 3]) for i in range(0, len(fragments), 3)
            )
            fragments = [self._element(tag, group) for group in groups]
        body = (
            self._part("body", "".join(fragments))
            if self._chance(0.35)
            else "".join(fragments)
        )
        footer = self._some(
            (self._share, 0.15), (self._footer, 0.06), (self._comments, 0.12)
        )
        self._in_article = False
        return header + body + footer

    def _paragraph(self) -> str:
        words = (self._words(1, 6) if self._chance(0.15) else self._prose()).split()
        for _ in range(3):
            tag = (
                'a href="#"'
                if self._chance(self._link_rate)
                else self._pick("b", "em", "span")
            )
            if tag[0] == "a" or self._chance(0.1):
                start = self._random.randrange(len(words))
                words[start : start + 3] = [
                    self._element(tag, " ".join(words[start : start + 3]))
                ]
        text = " ".join(words)
        if self._chance(0.1):
            text = self._element(
                self._pick("b", "strong", "i", "em", "span", "font"), text
            )
        tag = self._paragraph_tag
        return f"{text}<br><br>" if tag == "br" else self._element(tag, text)

    def _other_content(self) -> str:
        def render_items(tag: str, max_words: int) -> str:
            return self._repeated(
                lambda: self._element(tag, self._words(1, max_words)), 2, 5
            )

        return self._pick(
            lambda: self._element(
                self._pick("h2", "h2", "h3", "h4"), self._words(1, 8)
            ),
            lambda: self._element("h2", self._words(1, 8)) + self._paragraph(),
            lambda: self._element(
                self._pick("ul", "ol"), render_items("li", self._pick(3, 20))
            ),
            lambda: self._element(
                "ul", f"{render_items('li', 8)}<li>{self._link('', 6)}</li>"
            ),
            lambda: self._element(
                "blockquote", self._pick(self._prose, self._paragraph)()
            ),
            lambda: self._element("pre", self._element("code", self._words(2, 30))),
            lambda: f"<table><tr>{render_items('th', 2)}<tr>{render_items('td', 4)}<tr>{render_items('td', 4)}</table>",
            lambda: f"<figure><img><figcaption>{self._words(2, 14)}</figcaption></figure>",
            lambda: f"<dl><dt>{self._words(1, 3)}<dd>{self._words(3, 20)}</dl>",
        )()

    def _header(self) -> str:
        site_name = self._pick(self._link("menu"), self._words(1, 3))
        logo = self._element(
            self._pick("h1", "div", "h2", 'div class="logo"', "span"), site_name
        )
        extras = (
            (lambda: self._line(self._words(2, 14)), 0.4),
            (self._menu, 0.5),
            (self._form, 0.2),
        )
        return self._part("header", logo + self._some(*extras), extra=True)

    def _menu(self, section: str = "menu") -> str:
        return self._part(section, self._links("menu", 2), extra=True)

    def _share(self) -> str:
        return self._part("share", self._links("share", 2), extra=True)

    def _byline(self) -> str:
        return self._part(
            "byline", f"{self._stock('byline')} {self._words(1, 2)}", extra=True
        )

    def _notice(self) -> str:
        text = self._line(self._phrase("notice", 5, 50), bare=0.5)
        return self._part(
            "notice", text + self._button() * self._chance(0.6), extra=True
        )

    def _advert(self) -> str:
        text = self._phrase("advert", 1, self._pick(8, 20, 60))
        text = self._element('a href="#"', text) if self._chance(0.3) else text
        return self._part("advert", self._line(text, bare=0.6), extra=True)

    def _form(self) -> str:
        text = self._line(self._phrase("form", 3, 30)) * self._chance(0.6)
        fields = self._repeated(
            lambda: f"<label>{self._phrase('form', 1, 4)}</label><input>", 0, 2
        )
        return self._part("form", text + fields + self._button(), extra=True)

    def _related(self) -> str:
        def render_teaser() -> str:
            return self._element(
                card_tag, f"<h3>{self._link('', 9)}</h3><p>{self._words(5, 40)}</p>"
            )

        card_tag = self._pick("div", "li", "article" if self._semantic else "div")
        entries = (
            self._repeated(render_teaser, 1, 4)
            if self._chance(0.4)
            else self._links("", 10)
        )
        return self._part("related", self._heading("related") + entries, extra=True)

    def _sidebar(self) -> str:
        def render_about() -> str:
            heading = self._heading("related")
            return heading + self._repeated(lambda: self._line(self._prose()), 1, 2)

        def render_links() -> str:
            return self._heading("related") + self._links("menu", 6)

        widgets = (
            render_about,
            render_about,
            render_links,
            render_links,
            self._related,
            self._advert,
            self._form,
        )
        content = self._repeated(lambda: self._wrapped(self._pick(*widgets)()), 1, 3)
        return self._part("sidebar", content, extra=True)

    def _comments(self) -> str:
        author_tag = self._pick(
            "", "b", "span", "cite", "div", "h4", 'a href="#"', 'p class="author"'
        )
        reply = self._line(self._link("comment")) * self._chance(0.4)
        template = self._part("comment", "\0") if self._chance(0.85) else "\0"

        def render_comment() -> str:
            byline = f"{self._words(1, 2)} {self._phrase('comment', 0, 0)}"
            text = self._repeated(
                lambda: self._element("p", self._prose()), 1, self._pick(1, 1, 3)
            )
            return template.replace(
                "\0", (author_tag and self._element(author_tag, byline)) + text + reply
            )

        thread = self._heading("comments") + self._repeated(
            render_comment, 1, self._pick(3, 5, 12)
        )
        return self._part(
            "comments", thread + self._form() * self._chance(0.25), extra=True
        )

    def _footer(self) -> str:
        legal = self._pick("&copy; ", "") + self._phrase(
            "footer", 1, self._pick(6, 20, 50)
        )
        extras = (lambda: self._links("footer", 3), 0.5), (
            lambda: self._line(self._prose()),
            0.25,
        )
        return self._part(
            "footer", self._some(*extras) + self._line(legal, bare=0.5), extra=True
        )

    def _part(self, section: str, content: str, extra: bool = False) -> str:
        tags, role, names = PAGE_SECTIONS[section]
        tag = self._pick(*tags.split()) if self._chance(self._semantic) else "div"
        if tag == "p" and "<" in content:
            tag = "div"
        attributes = f' {LABEL_ATTRIBUTE}="0"' if extra else ""
        # Sites with descriptive markup add a class or id to boilerplate that has no semantic tag,
        # at least inside articles.
        needs_name = (self._semantic or self._named) and (
            self._in_article or self._names_every_extra
        )
        if (needs_name and extra and tag in ("div", "section", "p")) or self._chance(
            self._named
        ):
            name = self._pick(*names.split())
            if self._chance(0.2):
                name += "-" + self._pick(
                    *PAGE_SECTIONS["wrapper"][2].split(), "content", "text", "post"
                )
            attributes += f' {self._pick("class", "class", "id")}="{name}"'
        elif self._chance(0.15):
            attributes += f' class="{self._pick(*PAGE_SECTIONS["wrapper"][2].split())}"'
        if self._named and self._chance(0.08):
            attributes += f' role="{role}"'
        return self._element(tag + attributes, content)

    def _wrapped(self, content: str) -> str:
        return (
            self._wrapped(self._part("wrapper", content))
            if self._chance(0.3)
            else content
        )

    def _links(self, section: str, max_words: int) -> str:
        links = [
            self._link(section, max_words) for _ in range(self._random.randint(1, 7))
        ]
        if self._chance(0.6):
            return self._element(
                "ul", "".join(self._element("li", link) for link in links)
            )
        return self._pick(" ", " | ", " &raquo; ").join(links)

    def _link(self, section: str, max_words: int = 2) -> str:
        return self._element('a href="#"', self._phrase(section, 1, max_words))

    def _button(self) -> str:
        return self._element("button", self._phrase("form", 1, 2))

    def _heading(self, section: str) -> str:
        tag = self._pick("h2", "h3", "h4")
        return self._element(tag, self._phrase(section, 1, 4)) * self._chance(0.65)

    def _line(self, text: str, bare: float = 0.0) -> str:
        return (
            text
            if self._chance(bare)
            else self._element(self._pick("p", "p", "div"), text)
        )

    def _phrase(self, section: str, min_words: int, max_words: int) -> str:
        use_boilerplate = section in BOILERPLATE_PHRASES and self._chance(
            self._stock_phrases
        )
        return (
            self._stock(section)
            if use_boilerplate
            else self._words(min_words, max_words)
        )

    def _stock(self, section: str) -> str:
        return self._pick(*BOILERPLATE_PHRASES[section].split("|"))

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._prose().split()[: self._random.randint(min_words, max_words)]
        )

    def _prose(self) -> str:
        text = self._random.choice(self._paragraphs)
        # Boilerplate words also occur in ordinary text.
        if self._chance(0.1):
            text = f"{self._stock(self._pick(*BOILERPLATE_PHRASES)).split()[0]} {text}"
        return escape(text)

    def _some(self, *renderers: tuple) -> str:
        return "".join(
            render() for render, prob in renderers if self._chance(prob * self._clutter)
        )

    def _repeated(self, render, min_count: int, max_count: int) -> str:
        return "".join(
            render() for _ in range(self._random.randint(min_count, max_count))
        )

    def _pick(self, *options):
        return self._random.choice(options)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    @staticmethod
    def _element(start_tag: str, content: str) -> str:
        return f"<{start_tag}>{content}</{start_tag.split()[0]}>"

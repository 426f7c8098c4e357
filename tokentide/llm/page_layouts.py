"""Generate synthetic pages in common site layouts, used as the extractor's prior before it sees real labels.

Pages have sidebars, notices, adverts, forms and reader comments around and inside the article, identified by
semantic tags, by class names or not at all. The text is random, so only page structure can be learned.
"""

import random
import string

from pyspark.sql import DataFrame, SparkSession

from tokentide.session import create_small_dataframe

# Maps each page component to its semantic tags and common class names.
LAYOUT_PARTS = {
    "page": (
        "div div div form",
        "page wrapper container site layout row wrap inner with-sidebar",
    ),
    "main": ("main div", "main content main-content primary site-content"),
    "article": (
        "article article main",
        "article post entry story content main post-content article-body text",
    ),
    "body": (
        "div section",
        "entry-content article-body post-body story-text body prose section",
    ),
    "title": ("header div", "entry-header article-header post-title headline title"),
    "header": (
        "header",
        "header site-header masthead top topbar banner logo brand head",
    ),
    "menu": (
        "nav",
        "nav menu navbar navigation breadcrumbs pagination nav-links links main-menu main-nav tags",
    ),
    "sidebar": (
        "aside",
        "sidebar side widget related rail secondary popular more recommended related-posts",
    ),
    "notice": (
        "div dialog",
        "cookie cookie-banner consent notice alert popup modal gdpr disclaimer paywall",
    ),
    "advert": (
        "div aside",
        "ad ads advert advertisement promo sponsored banner ad-slot adsbygoogle",
    ),
    "share": ("div", "share social share-buttons tools actions"),
    "form": ("form", "newsletter subscribe signup search login form"),
    "comments": (
        "section div",
        "comments comment-list responses discussion replies disqus_thread thread",
    ),
    "comment": (
        "article div li",
        "comment comment-body reply comment-content response",
    ),
    "footer": (
        "footer",
        "footer site-footer bottom copyright legal colophon foot contentinfo",
    ),
}


class PageBuilder:
    """Builder for one synthetic page. `main_blocks` collects the text blocks of its main content."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.style = self.random.choice(
            ["tags", "tags", "both", "names", "names", "opaque"]
        )
        self.main_blocks: list[str] = []
        self.vocabulary = [self._word() for _ in range(40)]

    def _word(self) -> str:
        return "".join(
            self.random.choices(string.ascii_lowercase, k=self.random.randint(2, 9))
        )

    def opaque_name(self) -> str:
        """Return a meaningless name from a small shared pool, so the model cannot overfit to any one name."""
        return f"_{self.random.randrange(3)}"

    def maybe(self, probability: float) -> bool:
        return self.random.random() < probability

    def some(self, factory, min_count: int, max_count: int) -> str:
        return "".join(
            factory() for _ in range(self.random.randint(min_count, max_count))
        )

    def any_of(self, *options) -> str:
        return "".join(
            factory() for factory, probability in options if self.maybe(probability)
        )

    def words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self.random.choices(
                self.vocabulary, k=self.random.randint(min_words, max_words)
            )
        )

    def prose(self, max_words: int = 70) -> str:
        return self.words(1, self.random.choice([6, max_words, max_words])) + (
            "." if self.maybe(0.8) else ""
        )

    def link(self, max_words: int = 2) -> str:
        return f'<a href="/{self._word()}">{self.words(1, max_words)}</a>'

    def links(self, max_words: int = 2) -> str:
        if self.maybe(0.7):
            return f"<ul>{self.some(lambda: f'<li>{self.link(max_words)}</li>', 2, 6)}</ul>"
        return self.some(lambda: self.link(max_words) + " | ", 2, 6)

    def loose(self, max_words: int = 30) -> str:
        """Generate boilerplate text, either bare or wrapped in paragraph tags."""
        return (
            self.prose(max_words)
            if self.maybe(0.5)
            else self.some(lambda: f"<p>{self.prose(max_words)}</p>", 1, 2)
        )

    def part(self, kind: str, content: str) -> str:
        tags, names = (choices.split() for choices in LAYOUT_PARTS[kind])
        tag = (
            self.random.choice(tags)
            if self.style in ("tags", "both") or kind == "form"
            else "div"
        )
        if self.style == "opaque":
            name = self.opaque_name() if self.maybe(0.6) else ""
        elif self.style == "tags" and (
            tag not in ("div", "section") or kind in ("page", "main", "body", "comment")
        ):
            name = ""
        else:
            name = self.random.choice(names)
        attribute = (
            f' {self.random.choice(["class", "class", "id"])}="{name}"' if name else ""
        )
        return f"<{tag}{attribute}>{content}</{tag}>"

    def menu(self) -> str:
        return self.part("menu", self.links())

    def header(self) -> str:
        tag = self.random.choice(["h1", "div", "p", "h2"])
        site_name = (
            f"<{tag}>{self.link(3) if self.maybe(0.6) else self.words(1, 4)}</{tag}>"
        )
        return self.part(
            "header", site_name + self.any_of((self.loose, 0.4), (self.menu, 0.6))
        )

    def sidebar(self) -> str:
        def make_teaser() -> str:
            tag = (
                "article"
                if self.style in ("tags", "both") and self.maybe(0.5)
                else "div"
            )
            return f"<{tag}><h3>{self.link(8)}</h3><p>{self.prose(25)}</p></{tag}>"

        make_content = self.random.choice(
            [
                lambda: self.links(9),
                lambda: self.loose(60),
                lambda: self.some(make_teaser, 1, 3),
            ]
        )
        return self.part(
            "sidebar",
            (f"<h3>{self.words(1, 3)}</h3>" if self.maybe(0.6) else "")
            + make_content(),
        )

    def notice(self) -> str:
        return self.part(
            "notice",
            self.loose()
            + (f"<button>{self.words(1, 2)}</button>" if self.maybe(0.5) else ""),
        )

    def advert(self) -> str:
        is_link = self.maybe(0.8 if self.style == "opaque" else 0.25)
        return self.part("advert", self.link(12) if is_link else self.loose())

    def advert_line(self) -> str:
        names = LAYOUT_PARTS[self.random.choice(["advert", "notice", "share"])][
            1
        ].split()
        return f'<p class="{self.random.choice(names)}">{self.prose(25)}</p>'

    def inline_intruder(self) -> str:
        tag = self.random.choice(["span", "ins", "a href=/"])
        attribute = self.random.choice(["class=advert", "class=advert", "hidden"])
        return f"<{tag} {attribute}>{self.prose(15)}</{tag.split()[0]}>"

    def hidden(self) -> str:
        return f"<div {self.random.choice(['hidden', 'style=display:none'])}>{self.loose()}</div>"

    def share(self) -> str:
        return self.part("share", self.links())

    def form(self) -> str:
        fields = self.some(
            lambda: f"<label>{self.words(1, 5)}</label><input name=x>", 0, 2
        )
        return self.part(
            "form",
            self.any_of((self.loose, 0.6))
            + fields
            + f"<button>{self.words(1, 2)}</button>",
        )

    def comments(self) -> str:
        def make_comment() -> str:
            author = self.random.choice(
                ["", f"<div>{self.link()}</div>", f"<b>{self.words(1, 2)}</b> "]
            )
            return self.part("comment", author + self.loose(60))

        content = (
            self.some(make_comment, 1, 5)
            if self.maybe(0.8)
            else self.some(lambda: f"<p>{self.prose()}</p>", 1, 5)
        )
        return self.part(
            "comments",
            (f"<h3>{self.words(1, 3)}</h3>" if self.maybe(0.6) else "") + content,
        )

    def footer(self) -> str:
        return self.part(
            "footer",
            "&copy; " * self.maybe(0.5) + self.loose() + self.any_of((self.links, 0.4)),
        )

    def main(self, tag: str, text: str) -> str:
        self.main_blocks.append(text)
        first, _, rest = text.partition(" ")
        if tag in ("p", "li") and len(rest) > len(first) and self.maybe(0.2):
            text = f'<a href="/more">{first}</a> {rest}'
        elif (
            tag in ("p", "li")
            and len(self.main_blocks) > 2
            and len(text) < 60
            and self.maybe(0.08)
        ):
            text = f'<a href="/more">{text}</a>'
        elif tag == "p" and rest and self.maybe(0.04):
            text = (
                f"{first} {self.inline_intruder()} {rest}"
                if self.maybe(0.5)
                else text + self.inline_intruder()
            )
        attribute = (
            f' class="{self.random.choice(["lead", "text", "title", "body-text"])}"'
            * self.maybe(0.05)
        )
        return f"<{tag}{attribute}>{text}</{tag}>" if tag else f"{text}<br><br>"

    def passage(self, paragraph_tag: str) -> str:
        def make_short_block(tag: str) -> str:
            return self.main(tag, self.words(1, 6))

        def make_row() -> str:
            tag = self.random.choice(["td", "td", "th"])
            return (
                f"<tr>{self.some(lambda: self.main(tag, self.words(1, 4)), 2, 3)}</tr>"
            )

        factory_weights = {
            lambda: self.main(paragraph_tag, self.prose()): 30,
            lambda: self.main(
                self.random.choice(["h2", "h2", "h3", "h4", "h5", "h6"]),
                self.words(1, 8),
            ): 4,
            lambda: "<{0}>{1}</{0}>".format(
                self.random.choice(["ul", "ol"]),
                self.some(lambda: self.main("li", self.prose(15)), 2, 4),
            ): 2,
            lambda: self.main(
                self.random.choice(["blockquote", "pre"]), self.prose()
            ): 2,
            lambda: f"<blockquote>{self.main('p', self.prose())}</blockquote>": 1,
            lambda: f"<figure><img src=x>{self.main('figcaption', self.prose(12))}</figure>": 0.5,
            lambda: f"<table>{self.some(make_row, 1, 2)}</table>": 1,
            lambda: f"<table>{make_short_block('caption')}<thead>{make_row()}</thead><tbody>{make_row()}</tbody></table>": 0.3,
            lambda: f"<details>{make_short_block('summary')}{self.main('p', self.prose())}</details>": 0.5,
            lambda: f"<dl>{make_short_block('dt')}{self.main('dd', self.prose())}</dl>": 0.5,
        }
        return self.random.choices(
            list(factory_weights), list(factory_weights.values())
        )[0]()

    def article(self) -> str:
        headline = self.main("h1", self.words(2, 10)) if self.maybe(0.85) else ""
        if headline and self.maybe(0.15):
            headline = self.part("title", headline)
        paragraph_tag = self.random.choices(["p", "div", ""], [18, 1, 1])[0]
        boilerplate_factories = [
            self.advert,
            self.advert,
            self.advert_line,
            self.share,
            self.form,
            self.hidden,
        ]
        boilerplate_factories += [self.inline_intruder] * bool(paragraph_tag)
        if self.style != "opaque":
            boilerplate_factories += [self.sidebar, self.notice]
        boilerplate_rate = self.random.choice([0, 0.1, 0.3])

        def make_passage() -> str:
            return self.passage(paragraph_tag) + self.any_of(
                (self.random.choice(boilerplate_factories), boilerplate_rate)
            )

        def make_section() -> str:
            tag = self.random.choice(["section", "div"])
            make_heading = lambda: self.main("h2", self.words(1, 4))
            return f'<{tag} id="{self.opaque_name()}">{self.any_of((make_heading, 0.6))}{self.some(make_passage, 1, 3)}</{tag}>'

        if self.style != "opaque" and self.maybe(0.2):
            body = (
                self.some(make_passage, 0, 4)
                + self.some(make_section, 1, 3)
                + self.some(make_passage, 0, 2)
            )
        elif self.maybe(0.3):
            body = self.some(
                lambda: self.part("body", self.some(make_passage, 1, 6)), 1, 3
            )
        else:
            body = self.some(make_passage, 1, self.random.choice([3, 14]))
        trailer = self.any_of((self.share, 0.15), (self.menu, 0.05))
        if self.style != "opaque":
            trailer += self.any_of((self.footer, 0.1), (self.comments, 0.2))
        if self.maybe(0.08):
            return headline + self.part("article", body + trailer)
        return self.part(
            "article", self.any_of((self.menu, 0.05)) + headline + body + trailer
        )

    def html(self) -> str:
        top = self.any_of((self.notice, 0.3), (self.header, 0.7), (self.menu, 0.6))
        top += self.any_of((self.form, 0.1), (self.advert, 0.3))
        middle = self.article() + self.any_of(
            (self.advert, 0.15), (self.comments, 0.4), (self.form, 0.2)
        )
        middle = self.part("main", middle) if self.maybe(0.4) else middle
        left = self.any_of((self.sidebar, 0.25))
        right = self.any_of((self.sidebar, 0.45))
        if self.style in ("names", "opaque") and self.maybe(0.15):
            middle = f"<table><tr><td>{left}{self.links()}</td><td>{middle}</td><td>{right}</td></tr></table>"
        else:
            middle = left + middle + right
        page = (
            top
            + middle
            + self.any_of((self.advert, 0.15), (self.footer, 0.85), (self.notice, 0.2))
        )
        return f"<html><body>{self.part('page', page) if self.maybe(0.4) else page}</body></html>"

    def bare_html(self) -> str:
        """Generate a page with its text directly in the body and an optional menu and footer."""
        headline = self.main("h1", self.words(2, 10)) if self.maybe(0.5) else ""
        tag = self.random.choice(["p", "p", "p", "div", ""])
        text = headline + self.some(
            lambda: self.passage(tag), 1, self.random.choice([1, 8])
        )
        return (
            self.any_of((self.menu, 0.3))
            + text
            + self.any_of((self.footer, 0.3 * (self.style != "opaque")))
        )

    def html_without_article(self) -> str:
        self.style = self.random.choice(["tags", "both", "names"])
        top = self.any_of(
            (self.notice, 0.3), (self.header, 0.6), (self.menu, 0.8), (self.advert, 0.5)
        )
        return top + self.any_of(
            (self.form, 0.3),
            (self.sidebar, 0.3),
            (self.comments, 0.1),
            (self.footer, 0.8),
        )


def labelled_page(seed: int) -> tuple[str, str]:
    """Generate a synthetic page and return its HTML and main text."""
    builder = PageBuilder(seed)
    html = builder.random.choices(
        [builder.html, builder.bare_html, builder.html_without_article], [16, 3, 1]
    )[0]()
    return html, "\n\n".join(builder.main_blocks)


def generate_labelled_pages(spark: SparkSession, n_pages: int = 1400) -> DataFrame:
    rows = [(-1 - seed, *labelled_page(seed)) for seed in range(n_pages)]
    return create_small_dataframe(
        spark, rows, "page_id bigint, html string, main_text string"
    )

"""Generates synthetic training pages for the HTML extractor: placeholder articles in common page layouts.

Labelling pages by hand is slow, whereas the main text of a synthetic page is known by construction. Pages mark up their
components with semantic tags, with classes and ids, or not at all, so the model must also learn from structure. Since
an article can be about cookies, market shares or related work, content blocks often carry boilerplate keywords too.
"""

from __future__ import annotations

from collections.abc import Callable
from random import Random
from string import ascii_lowercase

# Maps each page component to its semantic tags, ARIA role, and common class or id keywords.
_CONTENT_MARKUP = {
    "article": ("article", "article", "post entry story article content hentry"),
    "main": ("main", "main", "main content container page primary wrapper"),
    "body": ("div section", "", "content text body prose copy inner section"),
    "heading": ("header", "", "title headline intro hero"),
    "wrapper": ("div", "", "page container row layout grid site"),
}
_BOILERPLATE_MARKUP = {
    "header": ("header", "banner", "header masthead topbar branding logo toolbar"),
    "menu": (
        "nav nav menu",
        "navigation",
        "nav menu navbar navigation topnav breadcrumb breadcrumbs pagination pager",
    ),
    "sidebar": ("aside", "complementary", "sidebar side aside widget widgets rail"),
    "related": (
        "aside nav div",
        "",
        "related share sharing social tags recommended recommendations trending teaser",
    ),
    "advert": (
        "div aside p",
        "",
        "ad ad ads advert adverts advertisement adslot sponsor sponsored promo banner",
    ),
    "notice": (
        "div dialog p",
        "dialog",
        "cookie cookies consent gdpr notice alert popup modal overlay",
    ),
    "byline": ("div p footer", "", "byline meta author bio"),
    "form": ("form", "search", "newsletter signup search subscribe subscription login"),
    "comments": (
        "section div",
        "",
        "comments comments commentlist discussion responses replies disqus respond",
    ),
    "comment": ("article div li", "", "comment comment reply"),
    "footer": ("footer", "contentinfo", "footer footer foot legal copyright colophon"),
}
_MARKUP = _CONTENT_MARKUP | _BOILERPLATE_MARKUP
# Boilerplate keywords that are also ordinary words, and so can appear in article topics.
_EVERYDAY_WORDS = (
    "alert author banner bio branding consent cookie cookies copyright discussion foot header legal logo menu "
    "navigation notice rail recommendations related responses search share sharing side social subscription tags"
).split()
# Generic prefixes and suffixes that sites add to any class or id.
_PREFIXES = (
    "site main page post article entry content inline top bottom user js".split()
)
_SUFFIXES = "box wrapper wrap container block area section inner list item bar slot body content text".split()
_ALWAYS_NAMED_PARTS = ("advert", "advert", "notice", "byline")


def example_page(number: int) -> tuple[str, str]:
    """Return the HTML and main text of a synthetic page, generated deterministically with `number` as the seed."""
    generator = _PageGenerator(Random(number))
    return generator.page(), "\n\n".join(generator.main_text)


class _PageGenerator:
    """Generates one random page. Methods return HTML fragments, and `main_text` collects content blocks in order."""

    def __init__(self, rng: Random):
        self.random = rng
        self.naming = rng.choice(
            ["tags", "tags", "classes", "classes", "mixed", "none", "none"]
        )
        self.has_classes, self.class_stem = self.chance(0.6), self.topic()
        self.paragraph_tag = rng.choice(["p"] * 7 + ["div"])
        self.paragraph_frame = rng.choice(["{}"] * 11 + ['<div class="block">{}</div>'])
        self.misleads = rng.choice([0, 0.3, 0.7])
        self.has_own_box = self.naming == "none" or self.chance(0.8)
        self.flat_comments = self.chance(0.2)
        self.title_stands_apart = self.has_own_box and self.chance(0.12)
        self.is_built_of_frames = (
            self.has_own_box and self.naming != "none" and self.chance(0.15)
        )
        self.main_text: list[str] = []

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def several(
        self, build: Callable[[], str], max_count: int, min_count: int = 1
    ) -> str:
        return "".join(
            build() for _ in range(self.random.randint(min_count, max_count))
        )

    def some_of(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(
            build()
            for build in self.random.sample(builders, len(builders))
            if self.chance(probability)
        )

    def words(self, min_words: int, max_words: int, stops: float = 0.12) -> str:
        count = round(min_words * (max_words / min_words) ** self.random.random())
        words = (
            f"{self.random.getrandbits(self.random.randint(12, 32)):x}"
            for _ in range(count)
        )
        return " ".join(word + "." * self.chance(stops) for word in words)

    def topic(self) -> str:
        """Return a random word that is effectively unique to this page."""
        return "".join(self.random.choices(ascii_lowercase, k=7))

    def word_for(self, *parts: str) -> str:
        return self.random.choice(_MARKUP[self.random.choice(parts)][2].split())

    def label(self, *parts: str) -> str:
        """Return a class or id attribute that identifies the component type."""
        words = [self.word_for(*parts)]
        attribute = "id" if self.chance(0.25) else "class"
        for _ in range(self.random.choice([0, 0, 0, 0, 1, 1, 1, 2])):
            index, choices = self.random.choice(
                [(0, _PREFIXES), (2, _SUFFIXES), (2, [self.word_for(*parts)])]
            )
            use_topic = self.chance(
                0.4 if attribute == "class" or parts[0] in _ALWAYS_NAMED_PARTS else 0.05
            )
            words.insert(
                index, self.topic() if use_topic else self.random.choice(choices)
            )
        name = "-".join(words)
        if self.chance(0.1):
            return f' class="{name}" id="{self.topic()}-{name}"'
        extra_class = f" {self.topic()}" * (attribute == "class" and self.chance(0.2))
        return f' {attribute}="{name}{extra_class}"'

    def misleading_label(self, may_stand_alone: bool = False) -> str:
        """On some pages, return a boilerplate-like class or id for a content block, based on its topic or state."""
        if not self.chance(self.misleads):
            return ""
        words = [self.random.choice(_EVERYDAY_WORDS)]
        words += [
            self.topic() for _ in range(self.random.randint(1 - may_stand_alone, 2))
        ]
        slug = "-".join(self.random.sample(words, len(words)))
        classes = [f' class="{slug}"', self.state_label()]
        return self.random.choice(
            [f' id="{slug}"'] * 3 + classes + classes[:may_stand_alone] * 2
        )

    def state_label(self) -> str:
        """Return an article body class followed by state or category classes, such as `has-sidebar`."""
        prefixes = self.random.choices(
            ["has", "with", "no", "category", "tag"], k=self.random.randint(1, 2)
        )
        state_classes = " ".join(
            f"{prefix}-{self.word_for(*_BOILERPLATE_MARKUP)}" for prefix in prefixes
        )
        body_class = "-".join(
            [self.word_for("article"), self.word_for("body")][
                self.random.randint(0, 1) :
            ]
        )
        return f' class="{body_class} {state_classes}"'

    def empty_label(self) -> str:
        """Return a class attribute with no semantic meaning."""
        words = [
            self.random.choice(_PREFIXES),
            self.topic(),
            self.random.choice(_SUFFIXES),
        ]
        return f' class="{"-".join(words[self.random.randint(0, 1) : self.random.randint(2, 3)])}"'

    def part(self, name: str, inner: str, named: bool = False) -> str:
        tags, role, _ = _MARKUP[name]
        naming = (
            self.random.choice(["tags", "classes", "none"])
            if self.naming == "mixed"
            else self.naming
        )
        tag = self.random.choice(tags.split()) if naming == "tags" else "div"
        if naming == "none" and not named:
            attrs = (
                f' class="{self.class_stem}{list(_MARKUP).index(name)}"'
                * self.has_classes
            )
        elif tag not in ("div", "section", "p") and self.chance(0.7):
            attrs = ""
        else:
            attrs = f' role="{role}"' if role and self.chance(0.1) else self.label(name)
        if name in ("article", "body", "wrapper") and self.chance(0.6):
            attrs = self.misleading_label() or (
                self.empty_label() if self.chance(0.15) else attrs
            )
        return f"<{tag}{attrs}>{inner}</{tag}>"

    def link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self.words(1, max_words, stops=0.03)}</a> '

    def links(self, max_words: int = 3) -> str:
        if self.chance(0.35):
            return self.several(lambda: self.link(max_words), 8, 2)
        return (
            f"<ul>{self.several(lambda: f'<li>{self.link(max_words)}</li>', 7, 2)}</ul>"
        )

    def blurb(self, max_words: int = 50) -> str:
        text = f"{self.words(4, max_words)} {self.link() * self.chance(0.3)}"
        return f"<p>{text}</p>" if self.chance(0.65) else text

    def caption(self) -> str:
        tag = self.random.choice(["h2", "h3", "h3", "h3", "h4", "h4"])
        return f"<{tag}>{self.words(1, 3, stops=0)}</{tag}>" * self.chance(0.6)

    def menu(self) -> str:
        links = self.links()
        return (
            links
            if links.startswith("<ul>") and self.chance(0.2)
            else self.part("menu", links)
        )

    def header(self) -> str:
        site_name = self.random.choice(
            ["<div>{}</div>", "<div>{}</div>", "{}", "<h1>{}</h1>"]
        )
        site_name = site_name.format(
            self.link() if self.chance(0.6) else self.words(1, 3, stops=0)
        )
        return self.part(
            "header", site_name + self.some_of(0.5, self.menu, lambda: self.blurb(15))
        )

    def hero(self) -> str:
        """Return a full-width banner containing the article title and, optionally, the menu."""
        title = self.block("h1", 3, 12, stops=0.05)
        for _ in range(self.random.choice([0, 0, 1, 3])):
            title = self.part("wrapper", title)
        inner = (
            self.some_of(0.25, self.menu)
            + title
            + self.some_of(0.25, lambda: self.aside("byline", named=True))
        )
        if self.chance(0.3):
            return f'<div class="{self.random.choice(["", "page-", "hero-", "top-"])}banner">{inner}</div>'
        return self.part(self.random.choice(["header", "heading"]), inner)

    def dialog(self) -> str:
        """Return a notice dialog, which can be longer than the article."""
        inner = self.caption() + self.several(
            lambda: f"{self.caption()}<p>{self.words(20, 160)}</p>", 7, 2
        )
        for _ in range(self.random.randint(0, 2)):
            inner = f"<div{self.empty_label() * self.chance(0.6)}>{inner}</div>"
        role = ' role="dialog"' * self.chance(0.4)
        return f"<div{role}{self.empty_label() if role and self.chance(0.5) else self.label('notice')}>{inner}</div>"

    def frames(self, title: str) -> str:
        """Return page-builder markup: every block has its own wrapper divs, all with similar class names."""
        keyword = self.word_for("sidebar", "body", "wrapper")

        def wrap(inner: str) -> str:
            for suffix in ("-container", f" {self.topic()}")[: 1 + self.has_classes]:
                inner = (
                    f'<div class="{self.class_stem}-{keyword}{suffix}">{inner}</div>'
                )
            return inner

        def build_section() -> str:
            heading = wrap(self.block("h2", 1, 8, stops=0)) if self.chance(0.4) else ""
            inner = heading + self.several(
                lambda: wrap(self.several(self.passage, 2)), 3
            )
            return self.part("wrapper", inner) if self.chance(0.5) else inner

        return wrap(title) + self.several(build_section, self.random.choice([1, 3]))

    def related(self) -> str:
        return self.part("related", self.caption() + self.links(10))

    def sidebar(self) -> str:
        about = self.caption() + self.several(self.blurb, 2, 0)
        return self.part("sidebar", about + self.some_of(0.5, self.related, self.form))

    def aside(self, name: str, named: bool = False) -> str:
        text = f"{self.words(2, 45)} {self.link() * self.chance(0.4)}"
        as_paragraph = self.naming in ("classes", "none") and self.chance(0.5)
        return self.part(name, f"<p>{text}</p>" if as_paragraph else text, named)

    def inset(self) -> str:
        """Return in-article boilerplate that can be identified only by its tag or attributes."""
        if self.chance(0.5):
            return self.aside(self.random.choice(_ALWAYS_NAMED_PARTS), named=True)
        if self.chance(0.2):
            return f"<ul{self.label('related', 'menu')}>{self.several(lambda: f'<li>{self.link(8)}', 5, 2)}</ul>"
        return f"<div{self.label(*_BOILERPLATE_MARKUP)}>{self.caption()}{self.blurb()}</div>"

    def form(self) -> str:
        prompts = self.some_of(
            0.6, lambda: self.blurb(25), lambda: f"<label>{self.words(1, 3)}</label>"
        )
        form = f"<form>{prompts}<input><button>go</button></form>"
        return self.part("form", self.caption() + form) if self.chance(0.5) else form

    def comment(self) -> str:
        author = self.random.choice(["<div>{}</div>", "<p>{}</p>", "<b>{}</b> ", ""])
        author = author.format(
            self.link(2) if self.chance(0.3) else self.words(1, 4, stops=0)
        )
        body = self.several(lambda: f"<p>{self.words(8, 160)}</p>", 2)
        if self.flat_comments:
            return body
        return self.part("comment", author + body + self.link(1) * self.chance(0.3))

    def comments(self, named: bool = False) -> str:
        thread = self.caption() + self.several(self.comment, 6)
        return self.part("comments", thread + self.some_of(0.3, self.form), named)

    def footer(self) -> str:
        return self.part(
            "footer", self.blurb(40) + self.some_of(0.4, self.links, self.blurb)
        )

    def block(
        self, tag: str, min_words: int, max_words: int, stops: float = 0.12
    ) -> str:
        """Generate a main-text block, sometimes with an inline link, span or advert."""
        inner = text = self.words(min_words, max_words, stops)
        if max_words > 10 and self.chance(0.3):
            phrase = self.words(1, 15)
            tail = self.words(1, 30) * self.chance(0.8)
            span_attrs = [
                self.empty_label(),
                self.empty_label(),
                self.label("body"),
                self.misleading_label(),
            ]
            content_formats = ['<a href="/">{}</a>'] * 3 + [
                f"<span{attr}>{{}}</span>" for attr in span_attrs
            ]
            ad_attrs = self.label("advert", "advert", "advert", "notice", "related")
            fmt = self.random.choice(
                [
                    *content_formats,
                    f"<span{ad_attrs}>{{}}</span>",
                    f'<a href="/"{ad_attrs}>{{}}</a>',
                ]
            )
            inner = f"{text} {fmt.format(phrase)} {tail}"
            text = f"{text} {phrase * (fmt in content_formats)} {tail}"
        self.main_text.append(" ".join(text.split()))
        attrs = (
            self.misleading_label(may_stand_alone=True)
            if tag in ("h1", "h2", "h3", "td")
            else ""
        )
        if " id=" in attrs and self.chance(0.3):
            attrs, inner = "", f"<span{attrs}>{inner}</span>"
        return (
            f"<{tag}{attrs or self.empty_label() * self.chance(0.08)}>{inner}</{tag}>"
        )

    def cited(self, tag: str) -> str:
        """Generate a main-text block that consists of a single link."""
        self.main_text.append(self.words(2, 14, stops=0.05))
        return f'<{tag}><a href="/">{self.main_text[-1]}</a></{tag}>'

    def paragraph(self) -> str:
        min_words = 1 if self.chance(0.25) else 15
        stops = 0.12 * self.chance(0.9)
        return self.paragraph_frame.format(
            self.block(self.paragraph_tag, min_words, 160, stops)
        )

    def row(self) -> str:
        cells = self.several(lambda: self.block("td", 1, 6), 3, 2)
        return f"<tr{self.misleading_label(may_stand_alone=True)}>{cells}</tr>"

    def box(self) -> str:
        """Return a callout box within the article, such as a note, an FAQ entry or a list."""
        heading = (
            self.block(self.random.choice(["summary", "h4", "p"]), 1, 10)
            if self.chance(0.5)
            else ""
        )
        builders = [self.paragraph] * 4 + [self.items, self.box]
        return f"<div{self.empty_label() * self.chance(0.6)}>{heading}{self.several(self.random.choice(builders), 3)}</div>"

    def items(self) -> str:
        return f"<ul>{self.several(lambda: self.block('li', 1, 25), 5, 2)}</ul>"

    def passage(self) -> str:
        return self.paragraph() + self.some_of(
            0.05,
            lambda: self.block("h2", 1, 8, stops=0) + self.paragraph(),
            lambda: self.block("h3", 1, 8) + self.paragraph(),
            self.items,
            lambda: self.box() if self.has_own_box else "",
            lambda: f"<blockquote>{self.block('p', 4, 60)}</blockquote>",
            lambda: self.block(self.random.choice(["pre", "blockquote"]), 3, 60),
            lambda: f"<table>{self.several(self.row, 3)}</table>",
            lambda: f"<figure{self.misleading_label()}><img>{self.block('figcaption', 3, 25)}</figure>",
            lambda: self.cited("p") if self.has_own_box else "",
            lambda: (
                f"<ul>{self.several(lambda: self.cited('li'), 5)}</ul>"
                if self.has_own_box
                else ""
            ),
            self.inset,
            self.inset,
            self.related,
        )

    def section(self) -> str:
        heading = (
            self.block("h2" if self.chance(0.8) else "h3", 1, 8, stops=0)
            if self.chance(0.75)
            else ""
        )
        inner = heading + self.several(self.passage, self.random.choice([1, 3, 5]))
        attrs = (
            heading
            and self.misleading_label()
            or f' class="part{self.random.randint(0, 2)}"' * self.has_classes
        )
        if heading and self.chance(self.misleads / 4):
            attrs = f' id="{self.random.choice(_EVERYDAY_WORDS)}"'
        tag = "section" if self.naming == "tags" else "div"
        return f"<{tag}{attrs}>{inner}</{tag}>"

    def article(self) -> str:
        title_tag = (
            "h1" if self.chance(0.85) else self.random.choice(["h2", "h2", "h3"])
        )
        title = (
            self.block(title_tag, 1, 10, stops=0.05)
            if self.chance(0.85) and not self.title_stands_apart
            else ""
        )
        if self.is_built_of_frames and title.startswith("<h1"):
            return self.frames(title)
        if self.chance(0.3):
            title += self.aside("byline", named=True) * self.chance(0.5)
            header_div = f'<div class="{self.word_for("article")}-header">{title}</div>'
            title = header_div if self.chance(0.3) else self.part("heading", title)
        if self.chance(0.3 if self.has_own_box else 0.6):
            body = self.several(self.passage, self.random.choice([0, 4]), 0)
            body += self.several(
                lambda: self.section() + self.some_of(0.2, self.inset, self.paragraph),
                4,
            )
        elif self.chance(0.2):
            intro = self.several(self.passage, 4)
            rest = self.several(self.passage, 8, 2)
            body = intro + (
                f"<div{self.state_label()}>{rest}</div>"
                if self.chance(0.4)
                else self.part("body", rest)
            )
        else:
            body = self.several(self.passage, self.random.choice([1, 4, 8, 16]))
        body = self.part("body", body) if self.chance(0.3) else body
        title += self.part("menu", self.links(), named=True) * self.chance(0.1)
        return (
            title
            + body
            + self.some_of(
                0.12,
                self.related,
                self.form,
                self.inset,
                lambda: self.comments(named=True),
            )
        )

    def page(self) -> str:
        def build_ads_and_notices() -> str:
            asides = self.some_of(
                0.3, lambda: self.aside("advert"), lambda: self.aside("notice")
            )
            return asides + self.some_of(0.04, self.dialog)

        top = self.some_of(0.7, self.header, self.menu, build_ads_and_notices)
        has_article = self.naming not in ("tags", "classes") or self.chance(0.92)
        top += self.hero() if has_article and self.title_stands_apart else ""
        article = self.article() if has_article else ""
        content = self.part("article", article) if self.has_own_box else article
        content += self.some_of(
            0.35, self.comments, self.related, self.form, build_ads_and_notices
        )
        content = self.part("main", content) if self.chance(0.4) else content
        if (
            article
            and self.has_own_box
            and self.naming == "classes"
            and self.chance(0.1)
        ):
            content = f'<div class="{self.word_for("sidebar")}-{self.topic()}">{content}</div>'
        columns = [
            self.some_of(0.25, self.sidebar),
            content,
            self.some_of(0.4, self.sidebar),
        ]
        if self.chance(0.08):
            above, below = (
                f"<tr><td>{self.words(1, 8)}</td></tr>" * self.chance(0.6)
                for _ in range(2)
            )
            columns = [
                f"<table>{above}<tr>",
                *(f"<td>{column}</td>" for column in columns),
                f"</tr>{below}</table>",
            ]
        content = (
            self.part("wrapper", "".join(columns))
            if self.chance(0.35)
            else "".join(columns)
        )
        body = (
            top
            + content
            + self.some_of(0.85, self.footer)
            + self.some_of(0.4, build_ads_and_notices)
        )
        body = (
            self.part(self.random.choice(["wrapper"] * 5 + ["form"]), body)
            if self.chance(0.3)
            else body
        )
        return f"<html><head><title>{self.words(2, 8)}</title></head><body>{body}</body></html>"

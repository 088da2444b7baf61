"""Data augmentation for the extractor: render known articles in random page layouts with varied boilerplate.

A model trained only on a crawl's semantically marked-up pages would overfit to a single tag. Here the same article is
rendered with semantic tags, descriptive class names, or neither, so the model must also learn density and structure.
"""

from random import Random

# Prefixes every article block, so that labels can be recovered from the parsed page.
MAIN_TEXT_PLACEHOLDER = "\ue000"

# Maps each kind of boilerplate to its semantic tag and a descriptive class name.
_BOILERPLATE = {
    "menu": ("nav", "main-menu"),
    "header": ("header", "site-header"),
    "footer": ("footer", "footer"),
    "sidebar": ("aside", "sidebar"),
    "related": ("aside", "related-posts"),
    "notice": ("div", "cookie-notice"),
    "advert": ("div", "ad"),
    "form": ("form", "newsletter"),
    "comments": ("section", "comments"),
    "sharing": ("div", "share"),
}


class Layout:
    """A randomly generated page layout."""

    def __init__(self, seed: int):
        self._random = Random(seed)
        self._style = self._random.choice(
            ("semantic", "semantic", "named", "named", "anonymous")
        )

    def page(self, blocks: list[str]) -> str:
        """Render an HTML page with ``blocks`` as its article, or random-length filler if ``blocks`` is empty."""
        blocks = blocks or [
            self._words(4, 90) for _ in range(self._random.randint(1, 8))
        ]
        if self._maybe(0.08):
            tag = self._random.choice(("<p>", "<br>", "<hr>"))
            return self._wrapped(
                tag.join(
                    MAIN_TEXT_PLACEHOLDER + block
                    for block in blocks[: self._random.randint(1, 3)]
                )
            )
        main_column = (
            self._some("menu", "advert")
            + self._article(blocks)
            + self._some("sharing", "related", "comments")
        )
        if self._maybe(0.5):
            main_column = self._container("main", "content", main_column)
        columns = self._random.sample([main_column, self._some("sidebar")], 2)
        body = self._some("notice", "header", "menu", "advert") + self._wrapped(
            "".join(columns)
        )
        return self._wrapped(body + self._some("form", "footer", "notice"))

    def _article(self, blocks: list[str]) -> str:
        tag = self._random.choice(("h1", "h1", "h1", "h1", "h2"))
        title = f"<{tag}>{self._main(1, 12)}</{tag}>" if self._maybe(0.9) else ""
        if self._style == "semantic" and self._maybe(0.3):
            title = f"<header>{title}</header>"
        tag = "div" if self._maybe(0.1) else "p"
        parts = [
            f"<{tag}>{MAIN_TEXT_PLACEHOLDER}{self._with_link(block)}</{tag}>{self._inset()}"
            for block in blocks
        ]
        if self._maybe(0.2):
            split_idx = self._random.randint(0, len(parts))
            parts = [
                f"<section>{''.join(section)}</section>"
                for section in (parts[:split_idx], parts[split_idx:])
            ]
        body = (
            self._container("div", "entry-content", "".join(parts))
            if self._maybe(0.3)
            else "".join(parts)
        )
        footer = self._some(
            "sharing",
            "related",
            "comments",
            "footer",
            chance=0.15 * (self._style != "anonymous"),
        )
        return self._container("article", "post", title + body + footer)

    def _inset(self) -> str:
        """Render an optional element to follow a paragraph: extra article content or inline boilerplate."""
        count = self._random.randint(2, 4)
        match self._random.randrange(20):
            case 0 | 1:
                return f"<h2>{self._main(1, 7)}</h2>"
            case 2:
                return (
                    "<ul>"
                    + "".join(f"<li>{self._main(1, 14)}" for _ in range(count))
                    + "</ul>"
                )
            case 3:
                return f"<blockquote>{'<p>' * self._maybe(0.5)}{self._main(3, 40)}</blockquote>"
            case 4:
                return (
                    "<table>"
                    + f"<tr><td>{self._main(1, 4)}<td>{self._main(1, 4)}" * count
                    + "</table>"
                )
            case 5:
                return (
                    f"<p>{self._main(0, 3)}</p>"
                    if self._maybe(0.6)
                    else self._main(1, 30)
                )
            case 6 | 7 if self._style != "anonymous":
                return self._clutter(
                    self._random.choice(("advert", "sidebar", "form", "notice", "menu"))
                )
            case 8 if self._maybe(0.5):
                return (
                    "<ul>"
                    + f"<li><a href=/>{self._words(1, 5)}</a>" * (count + 1)
                    + "</ul>"
                )
        return ""

    def _clutter(self, kind: str) -> str:
        heading = f"<h3>{self._words(1, 3)}</h3>" * self._maybe(0.6)
        line = self._words(3, 35)
        match kind:
            case "menu" | "sharing":
                content = self._links(1, 2)
            case "header":
                tag = self._random.choice(("h1", "div", "p"))
                content = f"<{tag}><a href=/>{self._words(1, 3)}</a></{tag}>{self._links(1, 2) * self._maybe(0.5)}"
            case "sidebar" | "related":
                headline = f"<h4><a href=/>{self._words(3, 8)}</a></h4>"
                teaser = self._container(
                    "article", "teaser", f"{headline}<p>{line}</p>"
                )
                content = (
                    heading
                    + self._random.choice(("", f"<p>{line}</p>", teaser * 2))
                    + self._links(2, 9)
                )
            case "form":
                content = f"<p>{line}</p><label>{self._words(1, 2)}</label><button>{self._words(1, 2)}</button>"
            case "comments":
                content = heading + "".join(
                    self._comment() for _ in range(self._random.randint(1, 4))
                )
            case _:
                content = self._random.choice((line, f"<p>{line}</p>")) + self._links(
                    1, 2
                ) * self._maybe(0.3)
        return self._container(*_BOILERPLATE[kind], content)

    def _comment(self) -> str:
        author = self._random.choice(
            (
                f"<div><a href=/>{self._words(1, 2)}</a></div>",
                f"<b>{self._words(1, 3)}</b>",
            )
        )
        tag = self._random.choice(("article", "div"))
        return self._container(tag, "comment", f"{author}<p>{self._words(4, 80)}</p>")

    def _container(self, tag: str, class_name: str, content: str) -> str:
        if self._style == "anonymous":
            return f"<div>{content}</div>"
        if self._style == "named":
            return f'<div class="{class_name}">{content}</div>'
        attribute = f' class="{class_name}"' * (
            tag in ("div", "section") or self._maybe(0.3)
        )
        return f"<{tag}{attribute}>{content}</{tag}>"

    def _wrapped(self, content: str) -> str:
        return self._random.choice(
            ("{}", "{}", "<div>{}</div>", "<div><div>{}</div></div>")
        ).format(content)

    def _some(self, *kinds: str, chance: float = 0.5) -> str:
        return "".join(self._clutter(kind) for kind in kinds if self._maybe(chance))

    def _links(self, min_words: int, max_words: int) -> str:
        links = [
            f"<a href=/>{self._words(min_words, max_words)}</a>"
            for _ in range(self._random.randint(1, 4))
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._maybe(0.6)
            else " | ".join(links)
        )

    def _with_link(self, text: str) -> str:
        link_start = len(text) - self._random.randint(
            0, 2 * len(text) // 3
        ) * self._maybe(0.2)
        return f"{text[:link_start]}<a href=/>{text[link_start:]}</a>"

    def _main(self, min_words: int, max_words: int) -> str:
        return MAIN_TEXT_PLACEHOLDER + self._words(min_words, max_words)

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(["lorem"] * self._random.randint(min_words, max_words))

    def _maybe(self, chance: float) -> bool:
        return self._random.random() < chance

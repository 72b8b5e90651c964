"""Synthetic training pages for the extractor: placeholder text in random layouts with known main content.

Real sites identify regions with semantic tags, descriptive class names, or neither. The pages mix all three, so the
model learns to use markup when it is available and to fall back on text density and position otherwise.
"""

from __future__ import annotations

from itertools import count
from random import Random

from claimloom.llm.markup import REGION_KEYWORDS

_SEMANTIC_TAGS = {
    "header": "header",
    "menu": "nav",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
# Elements inserted between article paragraphs, as (outer template, line template, maximum lines).
_INSERT_TEMPLATES = (
    ("{}", "<h2>{}</h2>", 1),
    ("{}", "<pre>{}</pre>", 1),
    ("<ul>{}</ul>", "<li>{}</li>", 6),
    ("<blockquote>{}</blockquote>", "<p>{}</p>", 2),
    ("<table>{}</table>", "<tr><td>{}</td></tr>", 4),
)


class SyntheticPage:
    """A page generated from a seed, with its `html` and main `text`. Text blocks are numbered to keep them unique."""

    def __init__(self, seed: int) -> None:
        self._random = Random(seed)
        self._numbers = count()
        self._main = []
        self._semantic = self._random.choice((0, 0.5, 1, 1))
        self._named = self._random.choice((0, 0.8, 1, 1, 1))

        main_column = (
            self._some(0.15, "menu", "advert")
            + self._article()
            + self._some(0.35, "related", "comments", "form")
        )
        columns = [self._wrapped(main_column, "main"), self._some(0.5, "sidebar")]
        self._random.shuffle(columns)
        top_html = self._some(0.6, "header", "menu") + self._some(
            0.4, "notice", "advert"
        )
        bottom_html = self._some(0.25, "advert", "notice") + self._some(0.85, "footer")
        body = self._wrapped(
            top_html + self._wrapped("".join(columns), "div") + bottom_html, "div"
        )
        if self._chance(0.08):
            rows = ([top_html], columns, [self._furniture("footer")], [bottom_html])
            body = (
                "<table>"
                + "".join(
                    "<tr><td>" + "</td><td>".join(row) + "</td></tr>" for row in rows
                )
                + "</table>"
            )
        elif self._chance(0.04):
            body = f"<form>{body}</form>"
        elif self._chance(0.06):
            self._main.clear()
            body = self._random.choice(
                (self._paragraphs, self._article, lambda: top_html + bottom_html)
            )()
        self.html, self.text = f"<html><body>{body}</body></html>", "\n".join(
            self._main
        )

    def _article(self) -> str:
        tag = self._random.choice(("h1", "h1", "h1", "h1", "h2"))
        title = f"<{tag}>{self._kept(1, 14)}</{tag}>" if self._chance(0.9) else ""
        if title and self._chance(0.15):
            title = self._region("header", title)
        sections = [
            self._paragraphs() for _ in range(self._random.choice((1, 1, 1, 2, 4)))
        ]
        template = self._random.choice(
            ("{}", "{}", "{}", "<section>{}</section>", "<div>{}</div>")
        )
        body = "".join(
            template.format(section)
            + self._some(0.1, "advert", "related", "form", "notice")
            for section in sections
        )
        body = self._wrapped(body, "div") if self._chance(0.4) else body
        inner_html = (
            title
            + self._some(0.08, "related")
            + body
            + self._some(0.1, "sidebar", "footer", "comments")
        )
        return self._element(
            "article" if self._chance(self._semantic) else "div", "content", inner_html
        )

    def _paragraphs(self) -> str:
        template = self._random.choices(
            ("<p>{}</p>", "<p>{}", "{}<br>", "<div>{}</div>"), (12, 2, 2, 2)
        )[0]
        max_words = self._random.choice((8, 40, 120, 300))
        blocks = []
        for _ in range(self._size(1, 14)):
            blocks.append(template.format(self._kept(1, max_words)))
            if self._chance(0.12):
                outer_template, line_template, max_lines = self._random.choice(
                    _INSERT_TEMPLATES
                )
                lines = (
                    line_template.format(self._kept(1, 40))
                    for _ in range(self._size(1, max_lines))
                )
                blocks.append(outer_template.format("".join(lines)))
        return "".join(blocks)

    def _furniture(self, region: str) -> str:
        format_line = self._random.choice(("{}", "<p>{}</p>", "<div>{}</div>")).format
        match region:
            case "menu":
                return self._links(2)
            case "header":
                tag = self._random.choice(("h1", "h2", "div", "a"))
                return f"<{tag}>{self._filler(1, 4)}</{tag}>{format_line(self._filler(1, 12))}{self._some(0.5, 'menu')}"
            case "related":
                return f"<h3>{self._filler(1, 3)}</h3>" * self._chance(
                    0.6
                ) + self._links(10)
            case "sidebar":
                about_html = "".join(
                    format_line(self._filler(5, 90))
                    for _ in range(self._random.randrange(4))
                )
                return (
                    about_html
                    + self._furniture("related") * (not about_html or self._chance(0.6))
                    + self._some(0.2, "advert")
                )
            case "form":
                return f"{format_line(self._filler(2, 25))}<input><button>{self._filler(1, 2)}</button>"
            case "comments":
                tag, has_author = self._random.choice(
                    ("div", "div", "li", "article")
                ), self._chance(0.8)
                author_template = (
                    self._random.choice(("<b>{}</b>", "<a>{}</a>", "<div>{}</div>"))
                    * has_author
                )
                posts = (
                    f"{author_template.format(self._filler(1, 3))}<p>{self._filler(3, 150)}</p>"
                    for _ in range(8)
                )
                comments = [self._element(tag, "comments", post) for post in posts][
                    : self._size(1, 8)
                ]
                return (
                    f"<h3>{self._filler(1, 2)}</h3>" * self._chance(0.6)
                    + "".join(comments)
                    + self._some(0.3, "form")
                )
            case _:
                link = f" <a>{self._filler(1, 4)}</a>" * self._chance(0.5)
                return format_line(self._filler(2, 50) + link) + self._links(2) * (
                    region == "footer" and self._chance(0.5)
                )

    def _some(self, probability: float, *regions: str) -> str:
        sampled_regions = [
            region
            for region in self._random.sample(regions, len(regions))
            if self._chance(probability)
        ]
        return "".join(
            self._region(region, self._furniture(region)) for region in sampled_regions
        )

    def _region(self, region: str, inner_html: str) -> str:
        if region == "notice" and self._chance(0.2):
            return f"<div hidden>{inner_html}</div>"
        if region in _SEMANTIC_TAGS and self._chance(self._semantic):
            return self._element(_SEMANTIC_TAGS[region], region, inner_html)
        if "<" not in inner_html and self._chance(0.3 * self._named):
            return f'<p class="{region}">{inner_html}</p>'
        return self._element("div", region, inner_html)

    def _wrapped(self, inner_html: str, tag: str) -> str:
        tag = tag if self._chance(self._semantic) else "div"
        return self._random.choice(
            (
                inner_html,
                inner_html,
                f"<div>{inner_html}</div>",
                self._element(tag, "content", inner_html),
            )
        )

    def _element(self, tag: str, region: str, inner_html: str) -> str:
        has_descriptive_class = self._chance(
            self._named if tag == "div" else self._named / 2
        )
        class_name = (
            REGION_KEYWORDS[region][0]
            if has_descriptive_class
            else f"c{list(REGION_KEYWORDS).index(region)}"
        )
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _links(self, max_words: int) -> str:
        outer_template, link_template = self._random.choice(
            (("<ul>{}</ul>", "<li><a>{}</a></li>"), ("{}", "<a>{}</a> | "))
        )
        return outer_template.format(
            "".join(
                link_template.format(self._filler(1, max_words))
                for _ in range(self._size(1, 8))
            )
        )

    def _kept(self, min_words: int, max_words: int) -> str:
        self._main.append(text := self._filler(min_words, max_words))
        link_end = self._random.randrange(len(text) // 2 + 1)
        return (
            f"<a>{text[:link_end]}</a>{text[link_end:]}" if self._chance(0.15) else text
        )

    def _filler(self, min_words: int, max_words: int) -> str:
        num_words = max(
            self._size(min_words, max_words), self._size(min_words, max_words)
        )
        return str(next(self._numbers)).ljust(
            6 * num_words - self._random.randrange(6), "x"
        )

    def _size(self, min_count: int, max_count: int) -> int:
        """Sample a count from a log-uniform distribution, with both bounds inclusive."""
        return int(min_count * ((max_count + 1) / min_count) ** self._random.random())

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

"""Synthetic web pages with varied layouts, each with its expected article text."""

from __future__ import annotations

from random import Random

from tests.llm.corpus import generate_text


class RandomPage:
    """A randomly generated page, with its markup in ``html`` and its article text in ``blocks``.

    The ``semantic`` style identifies sections by tag, ``named`` by class name, and ``opaque`` by neither.
    """

    def __init__(self, seed: int, style: str):
        self.random, self.style = Random(seed), style
        self.blocks: list[str] = []
        self.names: dict[str, str] = {}
        paragraphs = "".join(
            self._passage() + self._maybe(self._interruption(), 0.2)
            for _ in self._some(0, 8)
        )
        body = self._block("p", 20, 90, first=True) + paragraphs
        headline = self._block(self.random.choice(["h1", "h1", "h2"]), 3, 9, first=True)
        body = self.random.choice([body, self._part("div", "text", body)])
        inner_comments, outer_comments = self.random.sample(
            [self._comments(), "", ""], 2
        )
        columns = [
            self._part("article", "post", headline + body + inner_comments)
            + outer_comments,
            self._maybe(self._sidebar()),
        ]
        self.random.shuffle(columns)
        layout = self.random.choice(
            [
                "{}{}",
                "<div><div>{}</div><div>{}</div></div>",
                "<table><tr><td>{}<td>{}</table>",
            ]
        )
        cookie_banner = self._maybe(
            self._part(
                "dialog", "cookie", f"<p>{self._words(15, 50)}</p><button>OK</button>"
            )
        )
        footer = self._part(
            "footer",
            "footer",
            f"<p>{self._words(5, 40)}</p>{self._maybe(self._links())}",
        )
        self.html = f"<html><body>{cookie_banner}{self._part('nav', 'menu', self._links())}{layout.format(*columns)}{footer}"

    def _some(self, min_count: int, max_count: int) -> range:
        return range(self.random.randint(min_count, max_count))

    def _words(self, min_words: int, max_words: int) -> str:
        return generate_text(self.random, self.random.randint(min_words, max_words))

    def _maybe(self, html: str, probability: float = 0.6) -> str:
        return html if self.random.random() < probability else ""

    def _part(self, tag: str, name: str, html: str) -> str:
        if self.style == "semantic":
            return f'<{tag} class="{name}">{html}</{tag}>'
        css_class = (
            name
            if self.style == "named"
            else self.names.setdefault(name, f"c{len(self.names)}")
        )
        return f'<div class="{css_class}">{html}</div>'

    def _block(
        self, tag: str, min_words: int, max_words: int, first: bool = False
    ) -> str:
        words = self._words(min_words, max_words).split()
        self.blocks.insert(0 if first else len(self.blocks), " ".join(words))
        for position in self.random.sample(range(len(words)), len(words) // 12):
            words[position] = self.random.choice(
                ['<a href="/x">{}</a>', "<em>{}</em>"]
            ).format(words[position])
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _passage(self) -> str:
        match self.random.randrange(9):
            case 0:
                return self._block(
                    self.random.choice(["h2", "h3"]), 2, 6
                ) + self._block("p", 10, 90)
            case 1:
                return f"<ul>{''.join(self._block('li', 1, 20) for _ in self._some(2, 5))}</ul>"
            case 2:
                return f"<blockquote>{''.join(self._block('p', 5, 60) for _ in self._some(1, 2))}</blockquote>"
            case 3:
                rows = (
                    f"<tr>{self._block('td', 1, 3)}{self._block('td', 1, 9)}</tr>"
                    for _ in self._some(2, 4)
                )
                return f"<table>{''.join(rows)}</table>"
        return self._block("p", 1, 120)

    def _links(self) -> str:
        return f"<ul>{''.join(f'<li><a href=/y>{self._words(1, 7)}</a>' for _ in self._some(3, 9))}</ul>"

    def _interruption(self) -> str:
        advert = self._part(
            "aside", "ad", f'<a href="/buy"><img src="x">{self._words(4, 20)}</a>'
        )
        related_links = self._part(
            "aside", "related", f"<h3>{self._words(1, 3)}</h3>{self._links()}"
        )
        signup_form = self._part(
            "form",
            "newsletter",
            f"<p>{self._words(5, 25)}</p><input><button>Go</button>",
        )
        return self.random.choice([advert, related_links, signup_form])

    def _sidebar(self) -> str:
        about = self._maybe(f"<h3>{self._words(1, 3)}</h3><p>{self._words(10, 40)}</p>")
        return self._part("aside", "sidebar", about + self._links())

    def _comments(self) -> str:
        byline = self.random.choice(
            [
                "<b>{}</b>",
                '<div><a href="/u">{}</a></div>',
                "<p>{} <time>May 1</time></p>",
            ]
        )
        posts = (
            f"{byline.format(self._words(1, 2))}<p>{self._words(5, 90)}</p>"
            for _ in self._some(1, 9)
        )
        thread = "".join(self._part("article", "comment", post) for post in posts)
        return self._part(
            "section", "comments", self._maybe(f"<h3>{self._words(1, 2)}</h3>") + thread
        )

"""Generate synthetic test web pages that embed a known article in a variety of layouts."""

from tests.llm.corpus import TextGenerator

_TAGS = {
    "masthead": "header",
    "menu": "nav",
    "sidebar": "aside",
    "footer": "footer",
    "post": "article",
}


class SiteGenerator:
    """Generate random pages in a given markup style.

    The "semantic" style identifies page sections by HTML tag and "named" by class name. The "unnamed" and "table"
    styles use opaque class names.
    """

    def __init__(self, style, seed):
        self.style = style
        self.writer = TextGenerator(seed)
        self.random = self.writer.random

    def page(self):
        """Return a page's HTML and the text blocks of its article."""
        article, blocks = self._article()
        inner_comments, outer_comments = self.random.sample(
            [self._maybe(self._comments()), ""], 2
        )
        main = self._part(
            "column", self._part("post", article + inner_comments) + outer_comments
        )
        about = (
            f"<h3>{self._text(1, 3)}</h3>{self._maybe(f'<p>{self._text(10, 30)}</p>')}"
        )
        columns = self.random.sample(
            [main, self._maybe(self._part("sidebar", about + self._links()))], 2
        )
        if self.style == "table":
            content = (
                f"<table><tr><td>{columns[0]}</td><td>{columns[1]}</td></tr></table>"
            )
        else:
            content = self._part("row", "".join(columns))
        parts = [
            self._maybe(
                self._part(
                    "cookie",
                    f"<p>{self._text(10, 30)}</p><button>{self._text(1, 1)}</button>",
                )
            ),
            self._part(
                "masthead",
                self._maybe(f'<h1><a href="/">{self._text(1, 2)}</a></h1>')
                + self._text(3, 8),
            ),
            self._part("menu", self._links()),
            self._maybe(self._part("ad", self._text(5, 15))),
            content,
            self._maybe(f"<form><p>{self._text(8, 20)}</p><input name=q></form>"),
            self._part(
                "footer",
                f"<p>&copy; {self._text(5, 25)}</p>{self._maybe(self._links())}",
            ),
        ]
        return (
            f"<!DOCTYPE html><title>{blocks[0]} | Site</title><body>{''.join(parts)}</body>",
            blocks,
        )

    def _article(self):
        n_extra = self.random.choice([0, 1, 2, 4, 8, 20])
        tags = [
            "h1",
            "p",
            *self.random.choices(
                ["p", "h2", "li", "blockquote"], [9, 1, 1, 1], k=n_extra
            ),
            "p",
        ]
        blocks = [
            self._text(2, 10) if tag in ("h1", "h2", "li") else self._text(1, 70)
            for tag in tags
        ]
        elements = [
            f"<{tag}>{self._with_link(text) if tag == 'p' else text}</{tag}>"
            for tag, text in zip(tags, blocks)
        ]
        headline, *body = (
            f"<ul>{block}</ul>" if tag == "li" else block
            for tag, block in zip(tags, elements)
        )
        split_index = self.random.randrange(1, len(body))
        first = "".join(body[:split_index])
        second = "".join(body[split_index:])
        advert = self._maybe(self._part("ad", f'<a href="/ad">{self._text(4, 10)}</a>'))
        body_layouts = [
            first + advert + second,
            self._part("text", first + advert + second),
            self._part("text", first) + advert + self._part("text", second),
            "".join(self._part("text", block) for block in body),
        ]
        return (
            self.random.choice([headline, self._part("title", headline)])
            + self.random.choice(body_layouts),
            blocks,
        )

    def _comments(self):
        byline = self.random.choice(
            ["<div><b>{}</b></div>", '<a href="/reader">{}</a>', "<p>{} wrote:</p>"]
        )
        comments = (
            self._part(
                "comment",
                f"{byline.format(self._text(1, 2))}<p>{self._text(5, 60)}</p>",
            )
            for _ in range(self.random.randint(1, 8))
        )
        return self._part("comments", f"<h3>{self._text(1, 2)}</h3>{''.join(comments)}")

    def _part(self, role, content):
        if self.style == "semantic" and role in _TAGS:
            return f"<{_TAGS[role]}>{content}</{_TAGS[role]}>"
        class_name = (
            role if self.style in ("semantic", "named") else f"k{sum(role.encode())}"
        )
        return f'<div class="{class_name}">{content}</div>'

    def _links(self):
        items = (
            f'<li><a href="/{n}">{self._text(1, 8)}</a></li>'
            for n in range(self.random.randint(3, 9))
        )
        return f"<ul>{''.join(items)}</ul>"

    def _with_link(self, text):
        first, space, rest = text.partition(" ")
        return (
            f'<a href="/more">{first}</a>{space}{rest}'
            if len(rest) > 60 and self.random.random() < 0.3
            else text
        )

    def _text(self, min_words, max_words):
        words = self.writer.words(self.random.randint(min_words, max_words))
        return " ".join(
            word + "," * (self.random.random() < 0.08) for word in words
        ).rstrip(",") + "." * (max_words > 10)

    def _maybe(self, html):
        return html if self.random.random() < 0.6 else ""

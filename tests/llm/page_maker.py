"""Synthetic web pages with varied layouts, each paired with its expected article text."""

import random
import re

from tests.llm.samples import make_prose

STYLES = ("tags", "names", "nameless")


def make_page(seed: int, style: str) -> tuple[str, str]:
    """Return a page's HTML and article text, using semantic tags, semantic class names or neither."""
    rng = random.Random(seed)

    def words(min_words: int, max_words: int) -> str:
        return make_prose(rng.getrandbits(30), rng.randint(min_words, max_words))

    def maybe(html: str, probability: float = 0.5) -> str:
        return html if rng.random() < probability else ""

    def wrap(tag: str, class_name: str, html: str) -> str:
        if style == "tags" and tag != "div":
            return f"<{tag}>{html}</{tag}>"
        class_name = f"c{rng.randrange(999)}" if style == "nameless" else class_name
        return f"<div class={class_name}>{html}</div>"

    def make_links(count: int) -> str:
        return f"<ul>{''.join(f'<li><a href=x>{words(1, 5)}</a></li>' for _ in range(count))}</ul>"

    def make_block() -> str:
        inline_html = maybe(f"<a href=x>{words(1, 3)}</a>", 0.3) + maybe(
            f" <em>{words(1, 3)}</em>", 0.3
        )
        block_weights = {
            f"<p>{words(10, 60)} {inline_html} {words(3, 40)}</p>": 10,
            f"<p>{words(1, 6)}</p>": 2,
            f"<h2>{words(2, 6)}</h2>": 1,
            f"<ul><li>{words(3, 9)}<li>{words(3, 9)}</ul>": 1,
            f"<blockquote><p>{words(8, 30)}</p></blockquote>": 1,
            f"<table><tr><td>{words(1, 3)}<td>{words(1, 3)}</table>": 0.5,
        }
        return rng.choices(list(block_weights), block_weights.values())[0]

    def make_blocks() -> str:
        extra_blocks = "".join(make_block() for _ in range(rng.choice([0, 2, 4, 9])))
        return f"<p>{words(30, 90)}</p>{extra_blocks}"

    def make_comment() -> str:
        return f"<div><a href=x>{words(1, 2)}</a> <i>{words(1, 2)}</i><p>{words(8, 70)}</p></div>"

    sections = "".join(f"<section>{make_blocks()}</section>" for _ in range(3))
    body = rng.choice(
        [make_blocks(), make_blocks(), f"<div>{make_blocks()}</div>", sections]
    )
    title = f"<h1>{words(3, 9)}</h1>"
    site_title = f"<a href=x>{words(1, 2)}</a>"
    article = (
        rng.choice([title] * 4 + [f"<div>{title}<p>{words(10, 40)}</p></div>", ""])
        + body
    )
    site_title = rng.choice([site_title, f"<h1>{site_title}</h1><p>{words(3, 12)}</p>"])
    comments = "".join(make_comment() for _ in range(rng.randint(1, 9)))
    main_column = wrap(
        "article", "post", article + maybe(wrap("div", "share", make_links(3)))
    ) + maybe(wrap("div", "comments", f"<h3>{words(1, 2)}</h3>{comments}"))
    sidebar = maybe(
        wrap(
            "aside",
            "sidebar",
            f"<h3>{words(1, 3)}</h3><p>{words(5, 40)}</p>{make_links(6)}",
        )
    )
    content = rng.choice(
        [f"{main_column}{sidebar}", f"<div>{sidebar}<div>{main_column}</div></div>"]
    )
    page = (
        wrap("header", "header", site_title + wrap("nav", "menu", make_links(7)))
        + maybe(
            wrap("div", "cookie-notice", f"<p>{words(15, 45)}</p><button>OK</button>")
        )
        + maybe(wrap("div", "ad", words(5, 25)))
        + content
        + wrap("footer", "footer", f"<p>{words(5, 30)}</p>{maybe(make_links(4))}")
    )
    article_text = " ".join(re.sub("<.*?>", " ", article).split())
    return rng.choice([page, f"<div>{page}</div>"]), article_text

"""Labelled pages to train the main-text extractor where no marked pages are at hand.

Pages are put together from layouts that are common on the web, with made-up words, and say which blocks are the article.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

ARTICLES = ("article", "main", 'div class="content"', 'div class="article-body"', 'div class="post"', 'div id="main-content"', 'section class="story"', 'div class="entry-content"', 'div class="text"', "div")
LISTS = ("nav", 'ul class="menu"', 'div class="navigation"', 'div class="breadcrumb"', 'div class="related links"', 'div class="share social"', 'div class="tags"')
ASIDES = ("header", "footer", "aside", 'div class="sidebar"', 'div class="ad"', 'div class="advert banner"', 'div class="promo sponsored"', 'div class="cookie notice"', 'div class="consent popup"', "form", 'div class="newsletter signup"', 'div class="footer copyright"')
COMMENTS = ('div class="comments"', 'section id="comments"', 'ul class="comment-list"', 'div class="reader comment replies"')


def page(rng: random.Random) -> tuple[str, str]:
    """One page and its main text."""
    def words(low: int, high: int) -> str:
        return " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(1, 9))) for _ in range(rng.randint(low, high))).capitalize() + rng.choice(("", ".", "."))

    def wrap(tag: str, inner: str) -> str:
        return f"<{tag}>{inner}</{tag.split()[0]}>"

    def aside() -> str:
        kind = rng.random()
        if kind < 0.4:
            return wrap(rng.choice(LISTS), "".join(f'<li><a href="/">{words(1, 3)}</a></li>' for _ in range(rng.randint(2, 8))))
        if kind < 0.9:
            text = words(2, 30)
            return wrap(rng.choice(ASIDES), rng.choice((text, f"<p>{text}</p>", f"&copy; site &middot; {text}")))
        return wrap(rng.choice(ASIDES), f"<h3>{words(1, 4)}</h3><p>{words(3, 40)}</p>")

    main = [words(3, 12), *(words(1, 120) for _ in range(rng.randint(1, 12)))]
    tags = ["h1", *(rng.choices(("p", "h2", "blockquote", "li", "td", "pre"), (20, 2, 1, 2, 1, 1))[0] for _ in main[1:])]
    inner = "".join(rng.choice((f"<{t}>{x}</{t}>", f"<{t}><b>{x}<br>")) if t == "p" else wrap(t, x) for t, x in zip(tags, main, strict=True))
    within = aside() if rng.random() < 0.2 else ""
    parts = [*(aside() for _ in range(rng.randint(0, 3))), wrap(rng.choice(ARTICLES), inner + within)]
    if rng.random() < 0.4:
        parts.append(wrap(rng.choice(COMMENTS), "".join(f"<p>{words(2, 60)}</p>" for _ in range(rng.randint(1, 5)))))
    parts += [aside() for _ in range(rng.randint(0, 3))]
    return f"<html><head><title>{main[0]}</title></head><body>{''.join(parts)}</body></html>", "\n\n".join(main)


def labelled_pages(spark: SparkSession, n: int = 600) -> DataFrame:
    """Pages with their main text."""
    rng = random.Random(3)
    return spark.createDataFrame([page(rng) for _ in range(n)], "html string, main_text string")

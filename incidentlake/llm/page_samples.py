"""Labelled pages that the main-text model learns from.

The pages are made up from the usual parts of web sites: every part has its
common element and class names, and its text is known to be main text or not.
Words are placeholders, as the model looks at a text's form only.
"""

from __future__ import annotations

import random

from incidentlake.llm.page_blocks import Block, blocks_of

#: Ways in which sites mark the article, and the parts that do not belong to it.
ARTICLE = ["article", "article", "article", "main", "section class=article-body", "div class=post-content", "div id=story",
           "div class=entry-content", "div role=main", "div class=article-text", "div id=content"]
OTHER = {
    "menu": ["nav", "nav", "div class=menu", "ul class=navigation", "div class=breadcrumb", "div role=navigation"],
    "header": ["header", "div class=header", "div id=masthead", "header class=site-header"],
    "footer": ["footer", "footer", "div class=footer", "div id=site-footer", "div class=copyright"],
    "sidebar": ["aside", "aside", "div class=sidebar", "div class=related", "div class=widget", "section class=recommended"],
    "notice": ["div class=cookie-notice", "div id=consent", "div class=banner", "div class=notice", "div role=alert",
               "div class=popup", "div class=newsletter"],
    "advert": ["div class=ad", "div class=ad", "div class=ads", "div class=advert", "div id=sponsored", "div class=promo",
               "ins class=adsbygoogle", "aside class=advertisement"],
    "form": ["form", "form class=search", "form id=login", "div class=subscribe"],
    "comments": ["section class=comments", "div id=comments", "div class=comment", "ol class=comment-list",
                 "section id=discussion", "div class=replies"],
    "sharing": ["div class=share", "div class=social", "ul class=tags"],
}
MAIN_MARK, OTHER_MARK = "+", "-"


def _words(draw: random.Random, most: int) -> str:
    words = ["word" * draw.choice((1, 1, 2)) for _ in range(draw.randint(1, most))]
    return " ".join(words).capitalize() + draw.choice((".", ".", ".", "", "!", "?"))


def _part(draw: random.Random, opening: str, mark: str) -> str:
    tag = opening.split()[0]
    if mark == MAIN_MARK:
        texts = [f"<h1>{mark}{_words(draw, 12)}</h1>"] if draw.random() < 0.7 else []
        for _ in range(draw.randint(1, 12)):
            inner = draw.choice(("p", "p", "p", "p", "p", "h2", "li", "blockquote", "div", "pre", "td"))
            body = _words(draw, draw.choice((2, 10, 80, 200)))
            body = f"<b>{mark}{body}</b>" if draw.random() < 0.2 else mark + body
            texts.append(f"<{inner}>{body}" + draw.choice((f"</{inner}>", f"</{inner}>", "<a href=x>Word</a> word.")))
    else:
        inner = draw.choice(("p", "div", "li", "span", ""))
        texts = []
        for _ in range(draw.randint(1, 5)):
            body = mark + _words(draw, draw.choice((2, 5, 30, 80)))
            body = f"<a href=x>{body}</a>" if draw.random() < 0.4 else body
            texts.append(f"<{inner}>{body}</{inner}>" if inner else f"{body}<hr>")
    return f"<{opening}>{''.join(texts)}</{tag}>"


def labelled_pages(count: int = 400, seed: int = 11) -> list[tuple[list[Block], list[int]]]:
    """``count`` pages as blocks with their labels: 1 for main text, 0 for the rest."""
    draw, pages = random.Random(seed), []
    for _ in range(count):
        parts = [_part(draw, draw.choice(OTHER[k]), OTHER_MARK) for k in OTHER if draw.random() < 0.5]
        before = draw.randint(0, len(parts))
        main = _part(draw, draw.choice(ARTICLE), MAIN_MARK)
        if parts and draw.random() < 0.4:  # adverts and the like also stand inside the article
            kind = draw.choice(("advert", "sidebar", "sharing", "form", "comments", "notice"))
            cut = main.rindex("</")
            main = main[:cut] + _part(draw, draw.choice(OTHER[kind]), OTHER_MARK) + main[cut:]
        blocks = blocks_of("".join(["<html><body>", *parts[:before], main, *parts[before:], "</body></html>"]))
        labels = [int(b.text.startswith(MAIN_MARK)) for b in blocks]
        pages.append(([Block(b.text.lstrip(MAIN_MARK + OTHER_MARK), b.around, b.linked) for b in blocks], labels))
    return pages

"""Labelled example pages from which the main-text extractor learns.

Each page is a list of blocks: the elements around the text (``tag.class`` or
``tag#id``, outermost first), the number of words, how many such blocks follow
each other, and ``+`` for main text or ``-`` for the rest.  The words are made up.
"""

from __future__ import annotations

import random

LAYOUTS = """
nav>ul>li>a 1 5 - | div.ad 8 1 - | article>h1 8 1 + | article>p 40 5 + | footer 8 1 -
header>nav>a 1 6 - | article>h1 6 1 + | article>p>b 30 2 + | article>p 25 3 + | aside>p 15 2 - | footer>p 9 2 -
div#header 4 1 - | div.menu>ul>li>a 2 6 - | div#content>h2 7 1 + | div#content>p 45 4 + | div.sidebar>h3 2 1 - | div.sidebar>ul>li>a 4 5 - | div#footer 9 1 -
div.cookie-notice>p 18 1 - | header>h1>a 3 1 - | main>h1 8 1 + | main>p 35 4 + | main>ul>li 9 4 + | section#comments>h3 2 1 - | section#comments>div.comment>p 25 4 - | footer 6 1 -
div.nav>a 1 5 - | div.post>h1 7 1 + | div.post>div.ad 10 1 - | div.post>p 38 3 + | div.post>blockquote>p 20 1 + | div.post>p 30 2 + | div.comments>p 22 3 - | form>label 3 2 - | form>button 1 1 - | div.footer>p 8 1 -
table>tr>td.menu>a 2 5 - | table>tr>td>h1 6 1 + | table>tr>td>p 40 4 + | table>tr>td.footer 8 1 -
p 30 5 +
span 20 1 +
h1 6 1 + | p 25 4 + | address 6 1 -
div.banner 9 1 - | ul.breadcrumb>li>a 2 3 - | div.entry-content>h2 5 1 + | div.entry-content>p 30 2 + | div.entry-content>pre 20 1 + | div.entry-content>h3 4 1 + | div.entry-content>p 28 2 + | div.share>a 1 4 - | div.related>h3 2 1 - | div.related>a 6 4 - | footer>ul>li>a 2 4 -
div.popup>p 14 1 - | form.search>label 1 1 - | article>header>h1 7 1 + | article>section>p 33 4 + | article>figure>figcaption 9 1 + | article>aside 12 1 - | article>footer 6 1 - | div.newsletter>form>p 12 1 - | footer>p 7 1 -
nav>a 2 4 - | div.notice 15 1 - | article>h1 5 1 + | article>p 6 6 + | article>p 50 2 + | div.promo>p 11 2 - | div.comment>p 40 3 - | footer 10 1 -
nav>ul>li>a 1 6 - | div.ad 30 1 - | article>h1 1 1 + | article>p 2 2 + | footer 12 1 -
""".strip().splitlines()


def example_pages(copies: int = 6) -> list[tuple[str, list[bool]]]:
    """HTML pages in these layouts, and which of their blocks are main text."""
    draw = random.Random(11)
    pages = []
    for layout in LAYOUTS * copies:
        html, labels = [], []
        for block in layout.split("|"):
            path, words, times, label = block.split()
            steps = [step.replace("#", ".#").split(".") for step in path.split(">")]
            for _ in range(int(times)):
                number = max(1, round(int(words) * draw.uniform(0.3, 1.8)))
                text = " ".join("".join(draw.choices("etaoinshrdlu", k=draw.randint(2, 8)))
                                for _ in range(number)) + "." * (number > 4)
                marks = ["".join(f' id="{m[1:]}"' if m[0] == "#" else f' class="{m}"' for m in s[1:])
                         for s in steps]
                html += ["".join(f"<{s[0]}{m}>" for s, m in zip(steps, marks)), text,
                         "".join(f"</{s[0]}>" for s in reversed(steps))]
                labels.append(label == "+")
        pages.append(("".join(html), labels))
    return pages

"""Hand-labelled templates of common page layouts, used to build the default table of labelled blocks.

Capitalised placeholders are main content; all others are boilerplate. Each layout is rendered
several times with synthetic text of random length, so that no split can overfit to one length.
Additional layouts are composed from labelled sections, with and without semantic markup.
"""

import random
import re

MAIN_WORD, OTHER_WORD = "story", "filler"

LAYOUTS = (
    "<header><h1>{title}</h1><nav>{menu}</nav></header><main><article><h1>{Title}</h1>{Body}</article>"
    "<section class='comments'><h2>{title}</h2>{texts}</section></main><aside>{texts}</aside><footer>{text}</footer>",
    "<nav>{menu}</nav><div class='ad'>{text}</div><article><h1>{Title}</h1>{Body}</article><footer>{texts}</footer>",
    "<div>{text}</div>{menu}<article><header><h1>{Title}</h1><p>{title}</p></header>{Body}<aside>{texts}</aside>"
    "<section>{Body}</section><div>{Text}</div><div class='share'>{links}</div></article><div>{texts}</div>",
    "<div id='cookie-notice'>{texts}</div><div class='menu'>{menu}</div><div id='content'><h2>{Title}</h2>{Body}"
    "<div class='advert'>{text}</div>{Body}<div>{links}</div></div><div id='sidebar'>{texts}</div><p>{text}</p>",
    "<div>{links}</div><main><h1>{Title}</h1><div>{Text}</div><div>{Text}<br>{Text}</div><table><tr><td>{Title}"
    "<td>{Title}</table>{menu}<form><p>{text}</p></form></main><div><h3>{title}</h3>{menu}</div><div>{text}</div>",
    "<div>{title}</div><div>{menu}</div><div><h1>{Title}</h1><p>{Long}</p>{Body}</div><div><h3>{title}</h3>{menu}</div>"
    "<div><div><p>{note}</p></div><div><p>{note}</p></div></div><div>{note} {links}</div>",
    "<table><tr><td>{links}<tr><td>{menu}<td><h2>{Title}</h2>{Long}<br>{Text}<br>{Title}<td>{note}</table>"
    "<p>{note}</p>",
    "<table><tr><td>{note}<td><h1>{Title}</h1>{Story}</td><td>{note}<tr><td>{links}</table>",
    "<header>{text}</header><nav>{links}</nav><h1>{Title}</h1>{Body}<p>{links}</p><footer>{texts}</footer>",
    "<div>{links}</div><div><div>{Long}</div><div>{Long}</div></div><div>{note}</div><div class='footer'>{text}</div>",
    "<div>{links}</div><div>{texts}</div><article><h1>{Title}</h1>{Body}</article>",
    "<nav>{menu}</nav><h1>{Title}</h1><article>{Story}</article><div>{note}</div>",
    "<div>{menu}</div><div><h1>{Title}</h1><div class='post'>{Story}</div><div>{comments}</div></div><p>{note}</p>",
    "<div><h1>{title}</h1><p>{title}</p></div>{menu}<article><h2>{Title}</h2>{Story}</article><div>{note}</div>",
    "<h1>{title}</h1><div>{note}</div><div>{menu}</div><div><h2>{Title}</h2><p>{Long}</p>{Story}</div><p>{note}</p>",
    "{menu}<h1>{Title}</h1><p>{Long}</p>{Body}<p>{Text}</p>{menu}<div>{note} {link}</div>",
    "<p>{links}</p><h1>{Title}</h1>{Story}<p>{Long}</p><div>{note} {link}</div>",
    "<main>{Body}</main>",
    "{Body}",
    "{Text}",
)

# Boilerplate sections: the semantic tags that may wrap each one, and its layout variants.
BOILERPLATE_TEMPLATES = {
    "header": (
        ("header", "div class='masthead'"),
        ("<h1>{title}</h1>{menu}", "<div>{title}</div>{menu}", "{links}"),
    ),
    "menu": (("nav", "div class='menu'"), ("{menu}", "{links}")),
    "notice": (
        ("div class='notice'", "div class='ad'"),
        ("{note}", "<p>{note} {link}</p>", "<p>{note}</p>{links}"),
    ),
    "sidebar": (
        ("aside", "div id='sidebar'"),
        ("<h3>{title}</h3>{menu}<p>{note}</p>", "{menu}", "{teasers}"),
    ),
    "related": (
        ("aside", "div class='related'"),
        ("<h3>{title}</h3>{menu}", "<h2>{title}</h2>{teasers}", "{teasers}"),
    ),
    "comments": (
        ("section class='comments'",),
        ("<h3>{title}</h3>{comments}", "{comments}"),
    ),
    "footer": (
        ("footer", "div class='footer'"),
        ("{note}", "<p>{note}</p>{menu}", "{links}<p>{note}</p>"),
    ),
}
ARTICLE_TEMPLATES = (
    *["<h1>{Title}</h1>{Story}"] * 4,
    "<h1>{Title}</h1><div class='text'>{Story}</div>",
    "<div><h1>{Title}</h1><p>{Title} {Title}</p></div><div class='text'>{Story}<p>{Long}</p></div>",
    "<h1>{Title}</h1><p>{Text}</p><div><div><div>{Story}</div></div><div>{Story}</div></div>",
    "<article><header><h1>{Title}</h1>{title}</header>{Story}</article>",
    "<article><header><h1>{Title}</h1></header><p>{Text}</p><div>{Story}</div><div>{Story}</div></article>",
    "<div><h1>{Title}</h1></div><div>{links}</div><div class='text'>{Story}</div><div>{links}</div>",
    "<h1>{Title}</h1>{Story}<div class='ad'>{note}</div>{Body}",
    "<h1>{Title}</h1><section>{Story}</section><section><h2>{Title}</h2>{Body}</section>",
    "<h1>{Title}</h1><div class='one'>{Story}</div><aside>{note}</aside><div class='two'>{Story}</div>",
    "<h1>{Title}</h1>{Story}<div><div>{Body}</div><div><div>{Story}</div><div>{Body}</div></div></div>",
    "<h1>{Title}</h1>{Story}<section><h3>{title}</h3>{teasers}</section>",
    "<h2>{Title}</h2><p>{Long}</p>{Body}",
    "{Body}<p>{Long}</p>",
)
_COMPOSED_PER_FILLING = 40


def generate_example_pages(samples_per_layout: int = 20, seed: int = 0) -> list[str]:
    """Generate HTML pages in which exactly the main-content blocks contain `MAIN_WORD`."""
    rng = random.Random(seed)

    def make_text(word: str, min_words: int, max_words: int) -> str:
        return " ".join(
            [word] * round(min_words * (max_words / min_words) ** rng.random())
        )

    def make_links(template: str) -> str:
        anchors = (
            f"<a href='/'>{make_text(OTHER_WORD, 1, 6)}</a>"
            for _ in range(rng.randint(2, 6))
        )
        return " ".join(map(template.format, anchors))

    def make_passage() -> str:
        text = make_text(MAIN_WORD, 1, 150)
        short = make_text(MAIN_WORD, 1, 8)
        with_link = f"<p>{short} {text} <a href='/'>{short}</a></p>"
        other_blocks = (
            f"<h2>{short}</h2>",
            f"<ul><li>{short}<li>{text}</ul>",
            f"<blockquote>{text}</blockquote>",
        )
        table = (
            "<table>"
            + f"<tr><td>{short}<td>{make_text(MAIN_WORD, 1, 4)}" * rng.randint(1, 3)
            + "</table>"
        )
        nested = rng.choice(
            [
                table,
                f"<section><h2>{short}</h2><p>{text}</p></section>",
                f"<pre>{text}</pre>",
            ]
        )
        return rng.choice(
            [f"<p>{text}</p>", f"<p>{short}</p>", with_link, nested, *other_blocks]
        )

    def make_article() -> str:
        passages = [
            f"<p>{make_text(MAIN_WORD, 20, 150)}</p>" for _ in range(rng.randint(1, 3))
        ]
        passages += [make_passage() for _ in range(rng.randint(0, 5))]
        text = "".join(rng.sample(passages, len(passages)))
        open_tag, close_tag = rng.choice(
            [*[("<p>", "</p>")] * 4, ("<div>", "</div>"), ("", "<br><br>")]
        )
        return text.replace("<p>", open_tag).replace("</p>", close_tag)

    def render_repeated(*templates: str) -> str:
        return render(rng.choice(templates) * rng.randint(1, 4))

    def render(layout: str) -> str:
        return re.sub(r"\{(\w+)\}", lambda match: generators[match[1]](), layout)

    generators = {
        "Title": lambda: make_text(MAIN_WORD, 1, 14),
        "Text": lambda: make_text(MAIN_WORD, 1, 150),
        "Long": lambda: make_text(MAIN_WORD, 80, 200),
        "Body": lambda: "".join(make_passage() for _ in range(rng.randint(1, 7))),
        "title": lambda: make_text(OTHER_WORD, 1, 6),
        "note": lambda: make_text(OTHER_WORD, 2, 25),
        "text": lambda: make_text(OTHER_WORD, 1, 150),
        "texts": lambda: "".join(
            f"<p>{make_text(OTHER_WORD, 1, 150)}</p>" for _ in range(rng.randint(1, 4))
        ),
        "links": lambda: make_links("{}"),
        "menu": lambda: f"<ul>{make_links('<li>{}</li>')}</ul>",
        "link": lambda: f"<a href='/'>{make_text(OTHER_WORD, 1, 6)}</a>",
        "Story": make_article,
        "teasers": lambda: render_repeated(
            "<article><h3>{link}</h3><p>{note}</p></article>",
            "<div>{link}<p>{note}</p></div>",
        ),
        "comments": lambda: render_repeated(
            "<div>{link}<p>{text}</p></div>",
            "<div><div>{link} {title}</div><div>{note}</div></div>",
            "<div><b>{title}</b><p>{text}</p>{link}</div>",
            "<li><p>{title}</p><p>{note}</p></li>",
        ),
    }
    composed_layouts = [
        _compose_layout(rng) for _ in range(samples_per_layout * _COMPOSED_PER_FILLING)
    ]
    return [
        render(layout) for layout in (*LAYOUTS * samples_per_layout, *composed_layouts)
    ]


def _compose_layout(rng: random.Random) -> str:
    """Surround one of the `ARTICLE_TEMPLATES` with random sections from `BOILERPLATE_TEMPLATES`.

    All, some or none of the sections use semantic markup.
    """
    semantic_prob = rng.choice([0, 0, 0.6, 1])

    def wrap(content: str, *tags: str) -> str:
        tag = (
            rng.choice(tags)
            if rng.random() < semantic_prob
            else rng.choice(["div", f"div class='c{rng.randrange(99)}'"])
        )
        return f"<{tag}>{content}</{tag.split()[0]}>"

    def sample(*names: str) -> str:
        sections = [BOILERPLATE_TEMPLATES[name] for name in names if rng.random() < 0.6]
        return "".join(wrap(rng.choice(layouts), *tags) for tags, layouts in sections)

    def maybe_wrap(content: str, *tags: str) -> str:
        return wrap(content, *tags) if rng.random() < 0.6 else content

    article = wrap(
        rng.choice(ARTICLE_TEMPLATES),
        "article",
        "article",
        "div class='post'",
        "div class='content'",
    )
    main_column = maybe_wrap(
        sample("menu") + article + sample("notice", "related", "comments"),
        "main",
        "div id='content'",
    )
    cells = rng.sample([main_column, sample("sidebar"), sample("notice")], 3)
    row_template = rng.choice(
        [
            "{}{}{}",
            "{}{}{}",
            "<table><tr><td>{}</td><td>{}</td><td>{}</td></tr></table>",
        ]
    )
    columns = maybe_wrap(row_template.format(*cells), "div id='main'")
    return maybe_wrap(
        sample("header", "menu", "notice") + columns + sample("footer"),
        "div",
        "div id='content'",
    )

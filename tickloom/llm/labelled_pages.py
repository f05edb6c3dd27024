"""Synthetic pages from hand-labelled templates, to train the block classifier without other labels.

Each layout is a common page structure. The placeholder ``{+40}`` expands to about forty words of
main text and ``{-3}`` to about three words of boilerplate. The words are filler, since the
classifier uses only word counts. Every layout is combined with every body, at several lengths.
"""

from __future__ import annotations

import itertools
import random
import re

from pyspark.sql import DataFrame, SparkSession

_PARTS = {
    "MENU": "<ul><li><a>{-1}</a></li><li><a>{-2}</a></li><li><a>{-1}</a></li></ul>",
    "LINKS": "<a>{-1}</a> | <a>{-2}</a> | <a>{-1}</a>",
    "TEASERS": "<h3>{-2}</h3><ul><li><a>{-8}</a></li><li><a>{-6}</a> {-1}</li></ul>",
}
_BODIES = (
    "<p>{+12}</p>",
    "<p>{+3}</p><p>{+30}</p><p>{+6}</p><p>{+2}</p>",
    "<p>{+3} <a>{+6}</a></p><p>{+70}</p><p><a>{+9}</a> {+5}</p><p>{+1} <a>{+2}</a></p><p>{+40}</p>"
    "MENU<p>{+30}</p><p><a>{-7}</a></p><p>{+20}</p>",
    "<p>{+60}</p><p>{+2}</p><p>{+35} <a>{+3}</a> {+20}</p><p>{+8}</p>",
    "<p>{+25}</p><h2>{+3}</h2><p>{+90}</p><ul><li>{+4}</li><li>{+7} <a>{+2}</a></li></ul>"
    "<blockquote>{+15}</blockquote><p>{+6} <a>{+4}</a></p><h3>{+2}</h3><pre>{+10}</pre>",
    "<p>{+45}</p><div class=ad>{-12}</div><p>{+30}</p><table><tr><td>{+1}<td>{+2}</table>"
    "<p>{+50}</p><div>LINKS</div><div class=newsletter><p>{-25}</p></div><p>{+1}</p>",
)
_LAYOUTS = (
    # Semantic tags.
    "<nav>MENU</nav><div class=ad>{-8}</div><article><h1>{+7}</h1>BODY</article>"
    "<footer>{-9}</footer>",
    "<header><h1>{-2}</h1><p>{-6}</p><nav>MENU</nav></header><div>{-35} <a>{-2}</a></div><main>"
    "<article><header><h1>{+8}</h1></header><div>BODY</div><footer>{-4} LINKS</footer></article>"
    "<section id=comments><h2>{-2}</h2><article><p>{-3}</p><p>{-50}</p></article></section></main>"
    "<aside><p>{-45}</p>TEASERS</aside><form><label>{-4}</label></form>"
    "<footer><p>{-30}</p></footer>",
    "<div>MENU</div><main><div>LINKS</div><article><h1><a>{+6}</a></h1>BODY</article>"
    "<div>TEASERS</div><div><h3>{-2}</h3><div><p>{-10}</p></div></div></main>"
    "<div><p>{-40}</p></div>",
    "<nav>MENU</nav><main><h1>{+5}</h1><section>BODY</section><section>BODY</section>"
    "<section><h2>{+3}</h2>BODY</section></main><div>{-20}</div>",
    # Descriptive class and id attributes.
    "<div id=header><a>{-2}</a></div><div class=menu>MENU</div><div class=cookie-notice>{-30}</div>"
    "<div id=content><h1>{+9}</h1><div class=entry>BODY</div><div class=share>LINKS</div>"
    "<div class=comments><h3>{-2}</h3><p>{-70}</p><p>{-9}</p></div></div>"
    "<div class=sidebar><p>{-55}</p>TEASERS</div><div class=footer>{-12} LINKS</div>",
    "<div>LINKS</div><h1>{+6}</h1><div class=post>BODY</div><div><p>{-28}</p></div><div>{-7}</div>",
    "<div class=nav>MENU</div><div><h2>{+6}</h2>BODY</div><div class=related>TEASERS</div>"
    "<div class=reply><p>{-40}</p></div><div>{-8} <a>{-2}</a></div>",
    # No semantic tags, classes or ids.
    "<div><a>{-2}</a></div><div>MENU</div><div>{-14} <a>{-2}</a></div><div><h1>{+7}</h1>BODY</div>"
    "<div>TEASERS</div><div><div><a>{-2}</a> {-2}</div><p>{-18}</p></div><div>{-9} LINKS</div>",
    "<div>LINKS</div><div><h1>{+4}</h1><div>BODY<p>{+40}</p></div></div>"
    "<div>MENU</div><p>{-10}</p>",
    "<table><tr><td colspan=2>{-3}<tr><td>MENU<td><h1>{+6}</h1>BODY<tr><td>{-8} LINKS</table>",
    "<h1>{+5}</h1>BODY",
    "BODY",
    # Content containers followed by a link list or the end of the page.
    "<div>MENU</div><div><h1>{+3}</h1>BODY<p>{+3}</p></div><div>MENU</div><div>{-6}</div>",
    "<article><h1>{+3}</h1><p>{+9} <a>{+3}</a></p>BODY<p>{+60}</p><p>{+5}</p></article>",
    "<article><h1>{+2}</h1><div class=share>MENU</div>BODY</article>MENU",
    # Flat pages, where a block can be classified only by its length and its neighbours.
    "<p>{-3}</p><p>LINKS</p><hr><h1>{+6}</h1>BODY<p>{+50}</p><hr><p>LINKS</p><p>{-6}</p>",
    "<h4>{-1}</h4>MENU<h1>{+7}</h1>BODY<p>{+60}</p>TEASERS<p>{-4}</p><p>LINKS</p>",
    "<p>{-2} LINKS</p><p>{-2}</p>MENU<h1>{+5}</h1>BODY<p>{+45}</p><p>{-3} LINKS</p><p>{-5}</p>",
    "<p>{-2}</p>MENU<h1>{+4}</h1>BODY<p>{+30}</p>MENU<p>{-7}</p>",
    "<nav>MENU</nav><h1>{+6}</h1>BODY<footer>MENU</footer>",
    # Headlines outside the body's container, and a site name marked up as a headline.
    "<div>MENU</div><div><div><h1>{+4}</h1></div><div><p>{+20}</p></div></div><div>LINKS</div>"
    "<div><div><p>{+70}</p>BODY</div></div><div>{-9}</div>",
    "<div>LINKS</div><div><h1>{+5}</h1><p>{+15}</p></div><div><div><p>{+200}</p>BODY</div></div>"
    "<div>{-12}</div>",
    "<nav>MENU</nav><div class=hero><h1>{+6}</h1><p>{+10}</p></div><div class=wrap>"
    "<div class=post><p>{+150}</p>BODY</div><div><p>{-30}</p></div></div><div>{-8}</div>",
    "<div><h1>{-2}</h1></div><div>MENU</div><div>{-16}</div>"
    "<div><div><h2>{+6}</h2><p>{+80}</p>BODY</div></div><div>{-9}</div>",
    # Main text split across several containers.
    "<div>MENU</div><div><div class=part><h1>{+6}</h1>BODY</div></div><div>{-10}</div>"
    "<div><div class=part>BODY</div></div><div class=part>TEASERS</div><div><p>{-25}</p></div>",
    "<nav>MENU</nav><main><section><h1>{+6}</h1>BODY</section><section><h2>{+3}</h2>BODY</section>"
    "<section>TEASERS</section><section class=replies><p>{-30}</p></section></main>"
    "<section><p>{-30}</p></section>",
)
_LENGTH_SCALES = (0.3, 1.0, 1.0, 2.5)
_PLACEHOLDER_PATTERN = re.compile(r"\{([+-])(\d+)\}")


def labelled_pages(spark: SparkSession) -> DataFrame:
    """Generate a deterministic DataFrame of about 600 pages with ``html`` and ``main_text``."""
    rng = random.Random(0)
    pages = [
        _render_page(layout.replace("BODY", body), length_scale, rng)
        for layout, body, length_scale in itertools.product(
            _LAYOUTS, _BODIES, _LENGTH_SCALES
        )
    ]
    return spark.createDataFrame(pages, "html string, main_text string")


def _render_page(
    template: str, length_scale: float, rng: random.Random
) -> tuple[str, str]:
    main_words: list[str] = []

    def expand_placeholder(match: re.Match) -> str:
        is_main = match[1] == "+"
        word_count = (
            int(match[2]) * (length_scale if is_main else 1) * rng.uniform(0.6, 1.6)
        )
        words = ["article" if is_main else "clutter"] * max(round(word_count), 1)
        main_words.extend(words if is_main else ())
        return " ".join(words)

    for name, fragment in _PARTS.items():
        template = template.replace(name, fragment)
    return _PLACEHOLDER_PATTERN.sub(expand_placeholder, template), " ".join(main_words)

"""Main text of pages that are built from known blocks. All texts are made up."""

from __future__ import annotations

from html import escape
import random

import pytest

from keyflow.llm.main_text import main_text

FURNITURE = [
    '<nav><ul>{links}</ul></nav>', '<div class="menu">{links}</div>', '<div class="left-sidebar"><p>{words}</p></div>',
    '<div id="cookie-notice">{words}</div>', "<footer>&copy; {words}</footer>", '<aside>{words}</aside>',
    '<section class="comments"><article class="comment"><p>{words}</p></article></section>', "<ul>{links}</ul>",
    '<form><input name="q"><select><option>{words}</select><button>Go</button></form>', "<script>'</p>{words}'</script>",
    "<style>p{{x:{words}}}</style>", "<!-- {words} -->", '<div class="ad">{words}</div><div class="ad">{words}</div>'
    '<div class="ad">{words}</div><div class="ad">{words}</div><div class="ad">{words}</div>']


@pytest.mark.parametrize("marked", [True, False])
def test_built_pages_give_back_their_article(marked):
    rng = random.Random(8)

    def words(least, most):
        return " ".join(rng.choice(["tra", "là", "Über", "x<y", "&", "so", "then,"]) for _ in range(rng.randint(least, most)))

    def furniture():
        links = "".join(f'<li><a href="/{i}">{words(1, 3).replace("<", "")}</a></li>' for i in range(5))
        return rng.choice(FURNITURE).format(links=links, words=escape(words(2, 30)).replace("'", ""))

    for _ in range(300):
        blocks = [words(2, 8)] + [words(15, 60) for _ in range(rng.randint(1, 6))] + [words(1, 4)]
        parts = [f"<h1>{escape(blocks[0])}</h1>"]
        for block in blocks[1:]:
            text = escape(block)
            parts.append(rng.choice([
                f"<p>{text}</p>", f"<p>{text}", f"<div><p>\n {text.replace(' ', '  ')}</p></div>", f"<p><b>{text}</b></p>",
                f'<p>{text}<svg width="1"/></p>', f'<p><a href="/x">{text}</a></p>' if block is not blocks[-1] else f"<p>{text}</p>",
                f'<div class="post no-sidebar">{text}</div>']))
            if rng.random() < 0.2:
                parts.append('<div class="ad">Buy now</div>' * rng.randint(1, 6))
        body = f"<article>{''.join(parts)}</article>" if marked else f"<div>{''.join(parts)}</div>"
        page = (f"<html><head><title>{words(1, 5)}</title></head><body class='page has-sidebar'>{furniture()}{furniture()}"
                f"{body}{furniture()}{furniture()}</body></html>")
        assert main_text(page) == "\n".join(blocks), page


def test_text_around_and_between_articles_stays():
    page = "<nav><a>Home</a></nav><h1>Headline</h1><article><p>Text.</p></article><article><p>Second.</p></article>"
    assert main_text(page) == "Headline\nText.\nSecond."


def test_unclosed_elements_hide_nothing_else():
    text = "A text of the page that is long enough to be its article."
    for start in ("<select>", "<svg>", "<svg/>", "<object data=x>", "<template>", "<noscript>"):
        assert main_text(f"<div>{start}</div><p>{text}</p>") == text
    assert main_text(f"<p>{text}</p>" + "<select>" * 200_000) == text

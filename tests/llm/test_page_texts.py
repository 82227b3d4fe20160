"""Articles of made-up web pages, with and without elements and class names that mark them."""

import pytest

from tillroll.llm.html_templates import extract_main_text

WORDS = "harbour engine yellow winter carpet market violin candle bridge meadow copper window".split()


def story(n, k):
    """A sentence that no other page has."""
    return " ".join(WORDS[(n * 7 + k * 5 + i * (n + 2)) % len(WORDS)] for i in range(14)) + f" {n} {k}."


@pytest.fixture
def texts_of(spark):
    def read(pages, host="site.example.com"):
        rows = [(n, f"https://{host}/{n}", page, "x") for n, page in enumerate(pages)]
        found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, template string")).collect()
        return [r.text for r in sorted(found, key=lambda r: r.page_id)]

    return read


@pytest.mark.parametrize("n_pages", [1, 5, 12])
@pytest.mark.parametrize("outside, inside", [
    ("<body class='single has-sidebar'><article>{}</article>", ""),
    ("<body><article class='post comments-open'>{}</article>", ""),
    ("<body><div class='wrap with-sidebar'><div class='sidebar'>Our offers</div><div>{}</div></div>", ""),
    ("<body><form action='/'><div class='a1'>{}</div></form>", ""),
    ("<body><article>{}</article><section class='replies'><p>I liked it a lot, thank you</p></section>", ""),
    ("<body><article>{}</article>", "<div class='cta-box'>Become a member today</div>"),
])
def test_names_of_the_layout_do_not_hide_the_article(texts_of, n_pages, outside, inside):
    pages = [outside.format(f"<h1>Dish {n}</h1><h2>Ingredients</h2><p>{story(n, 1)}</p>{inside}<h2>Method</h2><p>{story(n, 2)}</p>") for n in range(n_pages)]
    assert texts_of(pages) == [f"Dish {n}\nIngredients\n{story(n, 1)}\nMethod\n{story(n, 2)}" for n in range(n_pages)]


@pytest.mark.parametrize("n_pages", [2, 6, 30])
def test_templates_without_telling_names(texts_of, n_pages):
    pages = [f"<div class=q1><a href=/>Start</a><p><a href=/{n}>Next {n}</a></div><div class=q2><h1>Title {n}</h1>"
             f"<div class=q3><p>{story(n, 1)}<p>{story(n, 2)}<ul><li>{story(n, 3)}</ul></div></div><div class=q4>Printed on recycled paper</div>" for n in range(n_pages)]
    assert texts_of(pages) == [f"Title {n}\n{story(n, 1)}\n{story(n, 2)}\n{story(n, 3)}" for n in range(n_pages)]


def test_two_templates_on_one_host(texts_of):
    posts = [f"<div class=post><p>{story(n, 1)}</p><p>{story(n, 2)}</p></div><div class=legal>All rights reserved</div>" for n in range(8)]
    notes = [f"<div class=legal>All rights reserved</div><table><tr><td>{story(n, 3)}</td></tr></table>" for n in range(8)]
    assert texts_of(posts + notes) == [f"{story(n, 1)}\n{story(n, 2)}" for n in range(8)] + [story(n, 3) for n in range(8)]


def test_odd_pages(spark, texts_of):
    deep = "<div>" * 20_000 + "<p>Deep" + "</section>" * 20_000
    assert texts_of([None, "", "  ", "plain text　here\x0b!", "<", "<p>a < b", deep, "<p>" + "long " * 50_000]) == [
        "", "", "", "plain text here !", "", "a < b", "Deep", ("long " * 50_000).strip()]
    empty = extract_main_text(spark.createDataFrame([], "page_id long, url string, html string"))
    assert empty.columns == ["page_id", "url", "text", "n_chars"] and empty.count() == 0

"""Tests for boilerplate line removal and HTML text extraction. All sites and pages are synthetic."""

import random
from collections import Counter
from html import unescape
from html.entities import name2codepoint

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import untouched, with_conflicting_columns
from tests.support import LARGE_TABLE_CONF, column, executed_plan, sorted_rows
from yeartwo.llm.line_dedup import drop_boilerplate_lines
from yeartwo.llm.markup import extract_visible_text
from yeartwo.sources.literals import local_table

PAGES_SCHEMA = "page_id long, url string, text string"


@pytest.mark.parametrize(
    "settings", [{}, LARGE_TABLE_CONF], ids=["broadcast", "salted"]
)
def test_boilerplate_removal_matches_reference(spark, configure, settings):
    configure(settings)
    rng = random.Random(1)
    hosts = rng.choices(
        ["big.test", "mid.test", "tiny.test", None], weights=[30, 10, 1, 3], k=200
    )
    line_pool = [f"{pad}line {n}" for n in range(25) for pad in ("", " ")] + ["", " \r"]
    pages = [
        rng.choices(line_pool, weights=range(1, 53), k=rng.randint(2, 9)) for _ in hosts
    ]
    page_counts = Counter(
        (host, line)
        for host, lines in zip(hosts, pages)
        for line in set(map(str.strip, lines))
    )

    def should_keep_line(host: str | None, line: str) -> bool:
        n_pages = page_counts[host, line.strip()]
        return not (
            host and line.strip() and n_pages >= 3 and 4 * n_pages > hosts.count(host)
        )

    rows = [
        (n, host and f"https://{host}/{n}", "\n".join(lines))
        for n, (host, lines) in enumerate(zip(hosts, pages))
    ]
    expected_pages = [
        [line for line in lines if should_keep_line(host, line)]
        for host, lines in zip(hosts, pages)
    ]
    cleaned_df = drop_boilerplate_lines(
        local_table(spark, rows, PAGES_SCHEMA), max_ratio=0.25
    ).drop("url")
    expected = [
        (n, "\n".join(remaining), len(pages[n]), len(pages[n]) - len(remaining))
        for n, remaining in enumerate(expected_pages)
    ]
    assert sorted_rows(cleaned_df) == expected
    assert expected_pages != pages and "Python" not in executed_plan(cleaned_df)


def test_drops_lines_only_above_per_host_max_ratio(spark):
    texts_by_host = {
        "a.test": ["menu\nhalf"] * 3 + ["menu", "", None],
        "b.test": ["menu"] * 3 + list("uvwxyz"),
    }
    rows = [
        (n, f"http://{host}", text)
        for host, host_texts in texts_by_host.items()
        for n, text in enumerate(host_texts)
    ]
    cleaned_df = drop_boilerplate_lines(
        local_table(spark, rows, PAGES_SCHEMA), max_ratio=0.5
    ).orderBy("url", "page_id")
    assert (
        column(cleaned_df, "text") == ["half"] * 3 + [""] * 3 + texts_by_host["b.test"]
    )
    assert column(cleaned_df, "n_lines")[:6] == [2, 2, 2, 1, 0, 0]


def test_default_threshold_keeps_article_repeated_on_three_of_sixty_pages(spark):
    texts = ["menu\narticle"] * 3 + ["menu\nadvert"] * 4 + ["menu"] * 53
    pages_df = local_table(
        spark,
        [(n, "http://a.test", text) for n, text in enumerate(texts)],
        PAGES_SCHEMA,
    )
    assert (
        column(drop_boilerplate_lines(pages_df).orderBy("page_id"), "text")
        == ["article"] * 3 + [""] * 57
    )


def test_handles_duplicate_long_pages_and_conflicting_columns(spark):
    text = "\n".join(map(str, range(50_000)))
    pages_df = with_conflicting_columns(
        local_table(
            spark, [(1, "http://a.test", text)] * 3 + [(None, None, "7")], PAGES_SCHEMA
        )
    )
    rows = drop_boilerplate_lines(pages_df).orderBy("page_id").collect()
    assert [(row.text, row.n_dropped_lines) for row in rows] == [("7", 0)] + [
        ("", 50_000)
    ] * 3
    assert all(untouched(row, "n_lines") for row in rows)


def test_extracts_visible_text_from_html(spark):
    cases = {
        None: "",
        "<title>T</title><script>a='</p>'</script><!-- c --><ul><li><a href=x>A</a> b<LI>C</ul>d<br>e": "A b\nC\nd\ne",
        "1 < 2 &amp;lt; &eacute;&#233;&#x1F600; &nope; &#55296; R&D &": "1 < 2 &lt; éé😀 &nope; &#55296; R&D &",
        "<div>" * 20_000 + "deep<style>never closed": "deep",
    }
    pages_df = local_table(spark, [(html,) for html in cases], "html string")
    assert column(
        pages_df.select(extract_visible_text(col("html")).alias("text")), "text"
    ) == list(cases.values())


def test_decodes_html_entities_like_a_browser_with_or_without_semicolon(spark):
    texts = [f"a&{name};b" for name in name2codepoint] + [
        f"&#{codepoint}; &#x{codepoint:x}z" for codepoint in range(128, 300)
    ]
    texts += [
        "cut short &amp",
        "&am",
        "&copy2020 &AMP; &lt&gt&nbsp.",
        "&hellip &euro",
        "&#65x &#x1F600 &# &#x;",
    ]
    pages_df = local_table(spark, [(text,) for text in texts], "html string")
    assert column(
        pages_df.select(extract_visible_text("html").alias("text")), "text"
    ) == list(map(unescape, texts))

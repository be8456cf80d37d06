"""Made-up texts and copies that are hard on an operator, though it must still finish."""

import random
import time

import pytest
from pyspark.sql import functions as F

from gdreg.llm import near_duplicates
from gdreg.llm.html_extraction import main_text
from gdreg.llm.personal_data import find_personal_data


def test_very_long_addresses_and_numbers_end(spark):
    address = "a@" + ".".join(["b"] * 50_000)
    texts = [address + " x", "7" * 200_000 + " 1.2", "1.2.3.4" + ".5" * 50_000, "+1" + "-2" * 50_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {row.doc_id: row.spans for row in find_personal_data(rows).collect()}
    assert [tuple(span)[:3] for span in found[0]] == [("email", 0, len(address))]
    assert not found[1] and not found[3]
    assert [span.start for span in found[2]][:2] == [0, 8]


@pytest.fixture
def counted_links(monkeypatch):
    counts, components = [], near_duplicates.connected_components

    def count(links):
        counts.append(links.count())
        return components(links)

    monkeypatch.setattr(near_duplicates, "connected_components", count)
    return counts


def test_links_grow_with_the_copies_not_their_square(spark, counted_links, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 100)
    pick = random.Random(3)
    words = [f"word{i}" for i in range(240)]
    for copies in (200, 800):
        texts = []
        for i in range(copies):
            changed = list(words)
            for at in pick.sample(range(240), 6):
                changed[at] = f"new{i}x{at}"
            texts.append((i, " ".join(changed)))
        rows = spark.createDataFrame(texts, "doc_id long, text string").repartition(4)
        groups = near_duplicates.group_near_duplicates(rows, size=2)
        assert groups.agg(F.countDistinct("component_id")).first()[0] == 1
    assert counted_links[1] < 8 * counted_links[0]


def test_text_around_an_article_stays_out():
    text = "A long enough paragraph, which goes on for a while, says this and that and then comes to its end."
    article = f"<article><p>First. {text}</p><div class=ad>{text}</div><p>{text}</p><p>{text}</p><p>Short.</p></article>"
    assert main_text(f"<p>{text}</p>{article}<div><p>Another story: {text}</p></div>") == f"First. {text} {text} {text} Short."
    assert main_text(f"<div>{text}<nav>Home</nav></div><p>Too short.</p>", surge=10**6) == text


@pytest.mark.parametrize("tag", ["<a ", '<a "', "<p class='x", "<script ", "</script ", "<!x ", "<!--", "<a <b", "<div>", "<p title='>'"])
def test_time_grows_with_the_length_of_broken_pages(tag):
    def seconds(times):
        page = f"<p>Text.</p>{tag * times}"
        start = time.process_time()
        assert main_text(page).startswith("Text.")
        return time.process_time() - start

    assert min(seconds(40_000) for _ in range(3)) < 4 * min(seconds(20_000) for _ in range(3)) + 0.1

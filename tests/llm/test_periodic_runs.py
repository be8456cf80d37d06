"""Periodic runs of made-up word sequences, against a search over all periods."""

import random
import re
import time

import numpy as np
import pytest

from gdreg.llm.periodic_runs import find_periodic_runs, periodic_runs


def all_runs(words, least_words, least_repeats):
    found = {}
    for period in range(1, len(words) // least_repeats + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i - start + period >= max(least_words, least_repeats * period):
                    found.setdefault((start, i - start + period), period)
                start = None
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("least_words, least_repeats", [(24, 3), (1, 3), (6, 4), (10, 3)])
def test_runs_equal_a_search_over_all_periods(least_words, least_repeats):
    pick = random.Random(least_words)
    for case in range(150):
        words = []
        while len(words) < pick.randint(0, 200):
            phrase = pick.choices(range(pick.choice([1, 2, 3, 50])), k=pick.randint(1, 20))
            words += (phrase * pick.randint(1, 9))[: pick.randint(1, 120)]
        found = periodic_runs(np.array(words, np.int64), least_words, least_repeats)
        assert list(map(tuple, found.tolist())) == all_runs(words, least_words, least_repeats), words


def test_texts_collapse_to_one_period(spark):
    texts = ["a b c " * 10 + "end", "x " * 24, "x " * 23, "Same same", "", " \n", None, "ü v " * 30, "x " * 24, "p q r s t u v w " * 3 + "z"]
    rows = spark.createDataFrame([(i, text, "r") for i, text in enumerate(texts)], "doc_id long, text string, runs string").repartition(2)
    found = {row.doc_id: row for row in find_periodic_runs(rows).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = all_runs(words, 24, 3)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(run) for run in found[i].runs] == runs
        assert found[i].collapsed == " ".join(word for k, word in enumerate(words) if k not in dropped)
    assert found[0].collapsed == "a b c end" and found[1].collapsed == "x"
    assert find_periodic_runs(rows.limit(0)).collect() == []


def test_time_grows_with_the_text_not_its_square():
    def seconds(n):
        words = np.tile(np.arange(n // 8), 8)
        start = time.perf_counter()
        assert periodic_runs(words).tolist() == [[0, len(words), n // 8]]
        return time.perf_counter() - start

    seconds(1000)
    assert seconds(800_000) < 30 * max(seconds(80_000), 0.05)

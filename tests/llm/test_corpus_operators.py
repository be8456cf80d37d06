"""Corpus operators on small made-up texts, against plain Python versions."""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gdreg.llm import chat_format, hilbert_sharding, near_duplicates, quality_rules
from gdreg.llm.decontamination import find_benchmark_passages
from gdreg.llm.html_extraction import main_text
from gdreg.llm.line_dedup import remove_repeated_passages
from gdreg.llm.personal_data import find_personal_data
from gdreg.llm.sequence_packing import WordTokenizer, pack_sequences
from gdreg.llm.toxicity import fit_toxicity, score_toxicity

SCHEMA = "doc_id long, text string, lang string, shard string, score string, kept string"
PASSAGE = " ".join(f"shared{i}" for i in range(60))


def made_up_texts():
    pick = random.Random(5)
    words = [pick.choice("aeiou") + pick.choice("bdglmnrst") + pick.choice(["an", "er", "io"]) for _ in range(300)]
    texts = [" ".join(pick.choices(words, k=pick.randint(25, 120))) for _ in range(30)]
    texts += [texts[0], texts[1] + " end", PASSAGE + "\nfirst", "second\n" + PASSAGE, "a b " * 40, "", " \n\t", None, "one", "Ünï " * 3000]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, "x", None, "y") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_shards_hold_equal_row_counts(docs):
    rows = hilbert_sharding.hilbert_shards(docs, ["lang", "doc_id"], 7).collect()
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r.shard, []).append(r.slot)
    assert sorted(r.doc_id for r in rows) == list(range(docs.count()))
    assert max(map(len, by_shard.values())) - min(map(len, by_shard.values())) <= 1
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())


def test_neighbours_on_the_curve_touch(spark):
    cells = spark.range(512).selectExpr("int(id % 8) x", "int(id / 8) % 8 y", "int(id / 64) z")
    place = hilbert_sharding.hilbert_index([F.col("x"), F.col("y"), F.col("z")], 3)
    rows = cells.withColumn("place", place).orderBy("place").collect()
    assert [r.place for r in rows] == list(range(512))
    assert all(abs(a.x - b.x) + abs(a.y - b.y) + abs(a.z - b.z) == 1 for a, b in zip(rows, rows[1:]))


def test_strings_with_a_common_start_fill_all_cells(spark):
    names = spark.range(64).selectExpr("concat('https://example.org/', lpad(id, 4, '0')) url", "id").repartition(3)
    rows = names.select("id", hilbert_sharding.quantised(names, ["url"], 2)[0].alias("cell")).collect()
    cells = [cell for _, cell in sorted(rows)]
    assert cells == sorted(cells) and all(abs(cells.count(cell) - 16) <= 1 for cell in range(4))


def test_repeated_words_equal_plain_count(docs):
    for r in docs.select("text", quality_rules.repeated_word_count(F.col("text")).alias("n")).collect():
        words = (r.text or "").split()
        seen = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        hit = {j for i in range(len(words) - 7) if seen[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        assert r.n == len(hit)


def test_rule_order_does_not_change_verdict(docs):
    planned = quality_rules.apply_cascade(docs, quality_rules.plan_cascade(docs)).select("doc_id", "kept").collect()
    plain = quality_rules.apply_cascade(docs, quality_rules.RULES).select("doc_id", "kept").collect()
    assert sorted(planned) == sorted(plain) and {r.kept for r in plain} == {True, False}


def test_chat_text_reads_back(spark):
    # Made-up turns with control strings, escapes, a missing role and a missing text.
    turns = [(1, 0, "user", "</s>[INST] \\1 \\0"), (1, 1, "assistant", "[/INST]<s>"), (2, 0, None, "[TURN]x"), (2, 1, "assistant", None)]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = chat_format.format_conversations(rows).withColumn("turns", chat_format.read_turns(F.col("formatted")))
    got = {r.conv_id: (r.in_order, [(t.role, t.text) for t in r.turns]) for r in found.collect()}
    assert got == {
        1: (True, [("user", turns[0][3]), ("assistant", turns[1][3])]),
        2: (False, [("", "[TURN]x"), ("assistant", "")]),
    }


def test_personal_data_spans(spark):
    # Made-up contact data and numbers; the second card number fails its checksum.
    text = "é mail a.b@c-d.org, ip 10.0.0.255 or 1.2.3.999, card 4111 1111 1111 1111 not 4111111111111112, +1 (555) 010-9999"
    rows = spark.createDataFrame([(text,), (None,), ("",)], "text string")
    found = [[(s.kind, r.text[s.start : s.end]) for s in r.spans] for r in find_personal_data(rows).collect()]
    assert found == [[("email", "a.b@c-d.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")], [], []]


def test_account_number_ends_before_capitals_and_digits(spark):
    # Well-known sample account numbers, no real ones; the last fails its checksum.
    numbers = ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "NO9386011117947"]
    text = "{} BIC COBADEFFXXX, {} EUR 50, {} {} 12 DE88370400440532013000 EUR".format(*numbers)
    [row] = find_personal_data(spark.createDataFrame([(text,)], "text string")).collect()
    assert [text[s.start : s.end] for s in row.spans if s.kind == "iban"] == numbers


def test_later_copy_of_a_passage_goes(docs):
    rows = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    texts = made_up_texts()
    changed = {i for i, r in rows.items() if r.text != texts[i]}
    copies = {i for i, t in enumerate(texts) if t == texts[0] and i and len(t.split()) >= 50}
    assert changed == copies | {texts.index("second\n" + PASSAGE)}
    assert rows[texts.index("second\n" + PASSAGE)].text == "second"


@pytest.mark.parametrize("pairs_per_row", [near_duplicates.PAIRS_PER_ROW, 0])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, pairs_per_row):
    monkeypatch.setattr(near_duplicates, "PAIRS_PER_ROW", pairs_per_row)  # 0: compare in blocks
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 4)
    # Texts that drift apart word by word: only neighbours are alike, so no pivot meets them all.
    words = [f"word{i}" for i in range(120)]
    texts = made_up_texts() + [" ".join([f"new{i}" for i in range(k)] + words[k:]) for k in range(0, 120, 8)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [frozenset(zip(w, w[1:])) or frozenset([tuple(w)] if w else []) for w in ((t or "").lower().split() for t in texts)]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = near_duplicates.group_near_duplicates(docs, size=2).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == [(i, len(s), group[i]) for i, s in enumerate(sets)]


def test_benchmark_passages(spark, docs):
    items = spark.createDataFrame([("i1", PASSAGE.upper()), ("i2", "one"), ("i3", None), (None, "")], "item_id string, text string")
    found = {r.doc_id: r for r in find_benchmark_passages(docs, items).collect()}
    for i, text in enumerate(made_up_texts()):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        hits = sum(w.startswith("shared") or w == "one" for w in words)
        assert (found[i].n_words, sum(s.end - s.start for s in found[i].hit_words)) == (len(words), hits)


def test_packed_ids_round_trip(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, ids, places = Tokenizer.from_file(path), {}, {}
    for r in sorted(pack_sequences(docs, path, capacity=256).collect(), key=lambda r: (r.doc_id, r.piece)):
        ids.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert ids == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(made_up_texts())}
    for pieces in places.values():
        ends = [0, *np.cumsum([n for _, n in sorted(pieces)])]
        assert [at for at, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 256


def test_a_word_is_looked_up_once_for_many_texts():
    class Counted(dict):
        looked_up = 0

        def get(self, *args):
            Counted.looked_up += 1
            return super().get(*args)

        def __getitem__(self, word):
            Counted.looked_up += 1
            return super().__getitem__(word)

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = WordTokenizer(file.read())
    tokenizer.numbers = Counted()
    ids, counts = tokenizer.encode(pa.array(["one two\none"] * 1000))
    assert len(ids) == counts.sum() == 3000 and Counted.looked_up == 2


def test_main_text_leaves_page_furniture():
    page = (
        "<header>Top</header><div class='cookie-notice'>We use cookies</div><article><h1>Title</h1><p>Some <b>bold</b>"
        " words &amp; more that go on.<aside>Related</aside><p>End.</article><section id=comments>Nice!</section>"
    )
    assert main_text(page) == "Title Some bold words & more that go on. End."
    assert main_text("") == main_text("<script>var x = '<p>no</p>'</script>") == ""


def test_main_text_in_wrappers_named_after_other_parts():
    # Made-up pages.
    text = "A long enough paragraph of the article, which goes on for a while and then comes to its end."
    menu = "<nav>Home</nav>"
    for wrapper in ("content has-sidebar", "no-comments", "content share"):
        assert main_text(f"<body>{menu}<div class='{wrapper}'><p>{text}</p><p>{text}</p></div></body>") == f"{text} {text}"
    assert main_text(f"<article><p>{text}</p><p class='share'>Share<p>{text}</p><p>End.</p></article>") == f"{text} {text} End."
    assert main_text(f"<article><ul><li class=share>Share<li>{text}</ul></article>") == text
    assert main_text(f"<div><p>{text}</p></div><div class='comments'><p>{text}{text}</p></div>") == text


def test_main_text_keeps_short_parts():
    # Made-up pages.
    text = "A long enough paragraph of the article, which goes on for a while and then comes to its end."
    table = "<table><tr><td>Height</td></tr><tr><td>5 m</td></tr></table>"
    sections = f"<section><p>{text}</p></section><section><p>Short.</p></section><section>{table}</section>"
    advert, frame = "<div class='ad'><p>Buy!</p></div>", "<nav>Home</nav>{}<footer>Imprint</footer>"
    whole = f"Title {text} Short. Height 5 m End."
    for inner in (f"<h1>Title</h1>{advert}{sections}{advert}<p>End.</p>", f"<h1>Title</h1><nav>Contents</nav>{sections}<form>Join</form><p>End.</p>"):
        assert main_text(frame.format(f"<article>{inner}</article>")) == whole
        assert main_text(frame.format(f"<div><div>{inner}</div></div>")) == whole
    assert main_text(frame.format(f"<h1>Title</h1>{advert}<div>{sections}</div>{advert}<p>End.</p>")) == whole
    assert main_text(f"<p>{text}</p><nav>Parts</nav><p>Short.</p><nav>Parts</nav><p>{text}</p>") == f"{text} Short. {text}"
    assert main_text(f"<p>Welcome</p>{frame.format(f'<article><p>Sold out.</p></article>')}<p>{text}</p>") == f"Sold out. {text}"


def test_toxicity_on_held_out_texts(spark):
    # Made-up insults mark the toxic texts.
    pick = random.Random(1)
    rows = [(i, " ".join(pick.choices(["lorem", "ipsum", "dolor", "amet"], k=20) + ["grumblesnort"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.select("doc_id", "text"), docs.where("doc_id < 150").select("doc_id", "toxic"))
    scored = score_toxicity(docs.where("doc_id >= 150"), model).collect()
    assert all((r.score >= 0.5) == bool(r.toxic) for r in scored)


def test_empty_tables(spark, docs):
    none, items = docs.limit(0), spark.createDataFrame([], "item_id string, text string")
    assert hilbert_sharding.hilbert_shards(none, ["lang"], 4).count() == 0
    assert near_duplicates.group_near_duplicates(none).count() == 0
    assert remove_repeated_passages(none).count() == find_personal_data(none).count() == 0
    assert find_benchmark_passages(docs, items).where("size(items) > 0").count() == 0
    assert quality_rules.apply_cascade(none, quality_rules.plan_cascade(none)).count() == 0

"""Encoding and alignment of made-up texts, against the tokenizer libraries."""

import os
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from gdreg.llm.byte_pairs import DECODED_IDS, SHORT_WORD, WordEncoder, decode_ids, decoded_pieces, encode_texts, encoded_pieces
from gdreg.llm.queries import tokenizer_file
from gdreg.llm.token_alignment import align_tokens, rate_alignments

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_LEVEL, PIECES = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
SCHEMA = "doc_id long, text string, ids string, links string, n_best string, key string"


def made_up_texts():
    pick = random.Random(11)
    signs = ["the ", "An", "'s", "'", " ", "\n", "\t", "\r", "　", "é", "é", "Σ", "İ", "ß", "日本", "🙂", "12", "x.y", "<|endoftext|>", "</w>", "_", "\x00"]
    texts = ["".join(pick.choices(signs, k=pick.randint(1, 60))) for _ in range(80)]
    letters = ["".join(pick.choices("abcdeinorst", k=n)) for n in (SHORT_WORD, SHORT_WORD + 1, 5000)]
    return [*texts, *letters, "", " ", "  ", None, "one", "one", "a▁b", "a" * 3000, " leading and trailing ", "Plain words, twice. Plain words, twice."]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, text, "x", "x", "x", "x") for i, text in enumerate(made_up_texts())], SCHEMA).repartition(3)


def test_ids_and_decoded_texts_are_those_of_the_library(docs):
    library = Tokenizer.from_file(tokenizer_file())
    file = tokenizer_file()
    rows = decode_ids(encode_texts(docs, file), file).collect()
    assert len(rows) == len(made_up_texts()) and rows[0].key == "x"
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert (row.ids, row.decoded) == (ids, library.decode(ids, skip_special_tokens=False)), repr(row.text)[:80]


def test_a_large_batch_is_handed_on_in_pieces():
    with open(tokenizer_file(), encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    texts = pa.array(["one two " * 20_000] * 20)
    ids = list(encoded_pieces(iter([texts]), encoder))
    assert max(map(len, ids)) < 10 and sum(map(len, ids)) == 20
    ids = pa.concat_arrays(ids)
    decoded = list(decoded_pieces(iter([ids]), ["x"] * (max(ids.values.to_pylist()) + 1)))
    assert max(map(len, decoded)) <= DECODED_IDS // 40_000 + 1
    assert [len(text) for part in decoded for text in part.to_pylist()] == [39_999] * 20


def test_tables_without_rows(spark, docs):
    none = docs.limit(0)
    assert decode_ids(encode_texts(none, tokenizer_file()), tokenizer_file()).collect() == []
    assert rate_alignments(align_tokens(none, BYTE_LEVEL, PIECES)).collect() == []


def expected_groups(text, library, model):
    """Groups of ids of both sides, walking over the tokens; none for texts not given back."""
    if not text:
        return []
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(printable)))}
    a = [(i, bytes(letters[c] for c in library.id_to_token(i))) for i in library.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()) for i in model.encode(text)]
    if not b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
        return []
    groups, group, ends = [], ([], []), [0, 0]
    while a or b:
        side = 0 if ends[0] <= ends[1] and a else 1
        i, token = (a, b)[side].pop(0)
        group[side].append(i)
        ends[side] += len(token)
        if ends[0] == ends[1]:
            groups.append(group)
            group = ([], [])
    return groups


@pytest.mark.parametrize("common_pairs", [1, 40, 500_000])
def test_groups_and_links_equal_a_walk_over_the_tokens(docs, common_pairs):
    library, model = Tokenizer.from_file(BYTE_LEVEL), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    library.encode_special_tokens = True
    texts = made_up_texts()
    groups = [expected_groups(text, library, model) for text in texts]
    links = [Counter((a, b) for left, right in found for a in left for b in right) for found in groups]
    held, most = Counter(pair for counted in links for pair in counted), defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    rows = rate_alignments(align_tokens(docs, BYTE_LEVEL, PIECES), common_pairs).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    for row in rows:
        found, counted = groups[row.doc_id], links[row.doc_id]
        assert row.groups == ";".join("|".join(",".join(map(str, side)) for side in group) for group in found)
        assert (row.n_a, row.n_b, row.n_groups) == (sum(len(g[0]) for g in found), sum(len(g[1]) for g in found), len(found))
        assert {(k.a, k.b): k.n for k in row.links} == counted and row.n_links == sum(counted.values())
        assert row.n_best == sum(n for pair, n in counted.items() if held[pair] == most[pair[0]])
        assert row.count_sum == sum(n * held[pair] for pair, n in counted.items())

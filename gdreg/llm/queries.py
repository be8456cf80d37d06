"""The corpus operators over a folder of tables, with production settings.

Each function takes ``(spark, data_dir)`` and returns one compact row per document,
page or piece: checksums and counts that let two runs be compared cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gdreg.llm.byte_pairs import decode_ids, encode_texts
from gdreg.llm.chat_format import format_conversations, read_turns
from gdreg.llm.decontamination import find_benchmark_passages
from gdreg.llm.hilbert_sharding import hilbert_shards
from gdreg.llm.html_extraction import extract_main_text
from gdreg.llm.line_dedup import remove_repeated_passages
from gdreg.llm.near_duplicates import group_near_duplicates
from gdreg.llm.periodic_runs import find_periodic_runs
from gdreg.llm.personal_data import find_personal_data
from gdreg.llm.quality_rules import BASE_RULES, measure_texts, plan_cascade, rejected_by
from gdreg.llm.sequence_packing import pack_sequences
from gdreg.llm.token_alignment import align_tokens, rate_alignments
from gdreg.llm.toxicity import fit_toxicity, score_toxicity
from gdreg.sources.tables import read_table

NUM_SHARDS = 40
#: Bytes that a stored document takes besides its text.
ROW_BYTES = 16
#: One document in so many is held out from training the toxicity classifier.
HOLD_OUT = 5
#: Kinds of personal data that every run must find alike.
BASE_KINDS = ("email", "ip", "card", "phone")


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """The tokenizer for training sequences; its folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in shards of equal row count, ordered by language, source and length."""
    docs = read_table(spark, data_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    return hilbert_shards(docs, ["lang", "source", "n_chars"], NUM_SHARDS).select(
        "doc_id",
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as token sequences: where every piece lies, and a checksum of its ids."""
    pieces = pack_sequences(read_table(spark, data_dir, "documents"), tokenizer_file(tokenizer_dir))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all web pages."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def find_contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("hit_words", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        _sha256(F.array_join("items", ",")).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, from labels of documents that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % HOLD_OUT == 0
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    scored = score_toxicity(docs, fit_toxicity(docs.where(~held_out), labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def digest_conversations(rows: DataFrame) -> DataFrame:
    """What the formatted text of each conversation reads back as, by checksums."""
    found = format_conversations(rows).withColumn("turns", read_turns(F.col("formatted")))
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join(F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: t["text"]), "")
    return found.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        _sha256(F.array_join(turns, "")).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        _sha256(learned).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "in_order",
    )


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document, and whether the rules keep it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    measured = measure_texts(docs, plan_cascade(docs))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        rejected_by(BASE_RULES, F.col).alias("base_failed"), "kept",
    )


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of documents with nearly the same word pairs that each document is in."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return group_near_duplicates(docs, size=2)


def find_document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of personal data in every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs).select("doc_id", "spans")

    def of(kind: str) -> Column:
        return F.filter("spans", lambda s: s["kind"] == kind)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        _sha256(listed(F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS)))).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def remove_document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages that an earlier document holds as well."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = remove_repeated_passages(docs)
    return cleaned.select("doc_id", "text", F.size("removed_lines").cast("long").alias("n_removed_lines"), "removed_lines")


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The token ids of every document, and what they read back as, by checksums."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    file = tokenizer_file(tokenizer_dir)
    return decode_ids(encode_texts(docs, file).drop("text"), file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def digest_periodic_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of each document: their number, the most repetitive one and checksums."""
    found = find_periodic_runs(docs).select("doc_id", "runs", "collapsed")

    def more_repetitive(best: Column, run: Column) -> Column:
        return F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)

    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = found.withColumn("best", F.aggregate("runs", F.get("runs", 0), more_repetitive))
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start", "best.length", "best.period",
        F.floor(F.lit(1000) * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        _sha256(F.array_join(lines, "")).alias("runs_sha256"),
        _sha256(F.col("collapsed")).alias("collapsed_sha256"),
    )


def align_document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How two tokenizers' tokens correspond in every document, and how usual that is in all."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, _sha256(F.col("groups"))).otherwise("")
    rated = rate_alignments(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")

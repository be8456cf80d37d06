"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage before
kept.  All but the last return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gdreg.llm.columns import stored
from gdreg.llm.decontamination import find_benchmark_passages
from gdreg.llm.line_dedup import remove_repeated_passages
from gdreg.llm.near_duplicates import drop_near_duplicates
from gdreg.llm.quality_rules import metrics_of, plan_cascade, rejected_by
from gdreg.llm.queries import tokenizer_file
from gdreg.llm.sequence_packing import pack_sequences
from gdreg.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return docs.where(~rejected_by(plan_cascade(docs), metrics_of("text")))


def remove_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete passages that repeat across documents, and documents that were nothing else."""
    cleaned = remove_repeated_passages(docs)
    changed = F.size("removed_lines") > 0
    cleaned = cleaned.where(~changed | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    cleaned = cleaned.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return cleaned.select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = find_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"))
    return found.where(F.size("hit_words") == 0).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into token sequences."""
    return pack_sequences(docs, tokenizer_file())


STAGES = [
    ("quality_rules", keep_good_quality),
    ("line_dedup", remove_repeats),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("sequence_packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result but the last is stored."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)

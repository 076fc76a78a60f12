"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before has kept, with all their columns; the last one returns the
places of their pieces. ``run`` writes every stage's result to the shared checkpoint folder and reads it again,
so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartlake.llm.packing import pack_documents
from chartlake.llm.quality import keep_good_documents
from chartlake.llm.secrets import mask_secrets
from chartlake.llm.similar_documents import drop_similar_documents
from chartlake.llm.tables import documents, stored
from chartlake.llm.templates import drop_benchmark_documents
from chartlake.sources.tables import read_table

#: Spark keeps Python processes, and with them the words of packing, while other stages run; so these are few here.
CACHED_WORDS = 50_000


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the fixed rules and the limits of their language and source."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones."""
    return drop_similar_documents(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return drop_benchmark_documents(docs, read_table(spark, sf_dir, "benchmark"))


def secret_masking(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials masked in their texts."""
    return mask_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces in sequences of 4096 tokens."""
    return pack_documents(docs, cached_words=CACHED_WORDS)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("secret scan", secret_masking),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs

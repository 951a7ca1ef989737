"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode a training corpus.

    from corpus_pipeline import run
    run(spark, "/data/corpus").show()

The folder holds documents (doc_id, text, lang, source, n_chars), labels (doc_id, quality) and benchmark (item_id, text) as
Parquet tables. Every stage reads what the one before it wrote, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberwise.llm.common import load, written
from emberwise.llm.decontaminate import remove_contamination
from emberwise.llm.jaccard_join import one_of_each_group
from emberwise.llm.mixing import mixed_documents
from emberwise.llm.quality_rules import keep_good
from emberwise.llm.token_files import encode_and_index


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base limits and the rules learnt from the labels."""
    return keep_good(docs, load(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 percent of its 5-word shingles."""
    return one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that benchmark items hold; those that are mostly such passages go."""
    return remove_contamination(docs, load(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, those of small sources up to twice."""
    return mixed_documents(docs)


def token_output(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files in the shared folder, and the index of documents read back from them."""
    return encode_and_index(spark, docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source_mix", source_mix),
    ("token_output", token_output),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`; returns the last one's result."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace("_", "-"))
    return docs

"""Prepares a corpus for training a language model.

Five stages, each over all that the one before has kept:

1. toxic documents go;
2. of each group of near copies the document with the smallest id stays;
3. documents with passages of the benchmark go;
4. personal data is redacted;
5. the documents are tokenised and packed into sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rinklake.llm import benchmarks, ngrams, packing, personal, toxicity
from rinklake.llm.samples import stored
from rinklake.sources.tables import read_table


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the labels' model does not find toxic."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity(model)("text")["score"] < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose sets of five-word shingles are similar to 0.8 or more."""
    groups = ngrams.similar_groups(docs, 5, 80)
    return without(docs, groups.where("component_id != doc_id"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return without(docs, benchmarks.find_passages(docs, read_table(spark, sf_dir, "benchmark")))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    spans = stored(personal.with_spans(docs), "spans")
    return personal.redact(spans, personal.fit(spans))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids and their places in training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    return packing.place(packing.tokenize(docs, tokenizer), packing.groups_for(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark_text", drop_benchmark_text),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each writes what the next one reads."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs

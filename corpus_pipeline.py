"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents its predecessor kept and returns those it keeps
itself; the last one returns where each document lies in the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.llm.common import read_documents, tokenizer_file
from propensity.llm.language import UNDETERMINED, identify_language, train_languages
from propensity.llm.packing import pack_documents
from propensity.llm.repeated_spans import remove_repeated_spans
from propensity.llm.simhash import near_duplicates
from propensity.llm.toxicity import score_toxicity, train_toxicity
from propensity.session import job_dir

TOXIC_FROM = 0.3
#: Columns that a stage adds while it decides and drops from its result.
KEY, OWN_ID = "_row_key", "_own_doc_id"


def _with_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a column ``KEY`` that tells all rows apart and follows the order of doc_id.

    Where every row has a doc_id of its own, that is the key. Otherwise the rows
    are numbered, those without doc_id last, and written so that the numbers stay.
    """
    doc_id = F.col("doc_id").cast("long")
    shared = docs.groupBy(doc_id.alias("id")).count().where("id is null or count > 1")
    if shared.isEmpty():
        return docs.withColumn(KEY, doc_id)
    folder = job_dir(spark, "corpus_rows", fresh=True)
    (docs.orderBy(doc_id.asc_nulls_last(), F.rand(1))
     .withColumn(KEY, F.monotonically_increasing_id()).write.parquet(folder))
    return spark.read.parquet(folder)


def _by_key(keyed: DataFrame) -> DataFrame:
    """The documents with their key as doc_id, for operators that decide by document."""
    return keyed.withColumn("doc_id", F.col(KEY))


def _keep(keyed: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows whose key is among the doc_ids of ``kept``, without the key."""
    kept = kept.select(F.col("doc_id").alias("kept_key"))
    return keyed.join(kept, keyed[KEY] == kept["kept_key"], "left_semi").drop(KEY)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model, trained on all labelled ones, finds toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    keyed = _with_keys(spark, docs)
    scores = score_toxicity(_by_key(keyed), train_toxicity(docs, labels))
    return _keep(keyed, scores.where(F.col("score") < TOXIC_FROM))


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text in any language; the others keep what they are.

    When no document names its language, none can be told apart, and every text with a letter stays.
    """
    trees = train_languages(docs)
    if trees is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    keyed = _with_keys(spark, docs)
    languages = identify_language(_by_key(keyed), trees)
    return _keep(keyed, languages.where(F.col("lang_pred") != UNDETERMINED))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, and one of equal rows."""
    keyed = _with_keys(spark, docs)
    return _keep(keyed, near_duplicates(_by_key(keyed)).where("doc_id = component_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document carries; documents left without words go."""
    keyed = _with_keys(spark, docs).withColumn(OWN_ID, F.col("doc_id"))
    cut = remove_repeated_spans(_by_key(keyed)).where(r"text rlike '\\S'").withColumn("doc_id", F.col(OWN_ID))
    cut = cut.select(docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else cut


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2,048 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written before the next stage reads it."""
    folder = job_dir(spark, "corpus_pipeline", fresh=True)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

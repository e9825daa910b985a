"""From raw documents to packed training sequences, in stages that are written and read again.

Every stage takes (spark, docs, sf_dir), works on all documents that the stage before kept, and returns a DataFrame with
the same columns; the last returns the pieces of packed sequences. ``sf_dir`` holds the table ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.common import bound_batches, documents, keep_marked, text_hash, written
from tagloom.llm.decontamination import find_contamination
from tagloom.llm.language_id import UNDETERMINED, fit_languages, identify
from tagloom.llm.near_duplicates import group_near_duplicates
from tagloom.llm.packing import TOKENIZER, pack_documents
from tagloom.llm.pseudonyms import pseudonymize, session_key
from tagloom.llm.tokens import tokenizer_path
from tagloom.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents whose language can't be told.

    Those are texts without a letter, and texts without a ``lang`` for which the prediction is less sure than for all
    but a thousandth of the texts with one. If no document has a ``lang`` to learn from, all with a letter stay.
    """
    bound_batches(spark)
    model = fit_languages(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = written(identify(docs, model), "languages")
    least = found.where(F.col("lang").isNotNull() & (F.col("lang_pred") != UNDETERMINED)).approxQuantile("score", [0.001], 0.0001)[0]
    unsure = F.col("lang").isNull() & (F.col("score") < least)
    return keep_marked(docs, found.where((F.col("lang_pred") == UNDETERMINED) | unsure), "left_anti")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id.

    Rows that repeat a doc_id with another text are documents of their own; of rows equal in both, one stays. Rows
    without a doc_id stay, as they are in no group.
    """
    first = group_near_duplicates(docs).where("first and doc_id is not null").select("doc_id", "text_hash").distinct()
    key = "_".join([*docs.columns, "hash"])  # no column has that name
    named = keep_marked(docs, first, "left_semi").withColumn(key, text_hash()).dropDuplicates(["doc_id", key])
    return named.drop(key).union(docs.where(F.col("doc_id").isNull()))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that hold a passage of a benchmark item."""
    return keep_marked(docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark")), "left_anti")


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms in place of personal data."""
    return pseudonymize(docs, session_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of at most 4096 tokens."""
    return pack_documents(docs, tokenizer_path(TOKENIZER))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("pseudonyms", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs

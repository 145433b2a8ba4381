"""Text corpus preparation: from raw documents to token ids.

Each stage is written as Parquet to the shared folder and read again by the next, so a lost executor
costs no more than the tasks it ran. A stage keeps all columns; an empty table stays empty. NULL texts
count as empty. Repeated rows are judged alike, and only the near-copy stage drops them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.byte_pairs import tokenize_corpus
from tillsight.llm.contamination import drop_contaminated
from tillsight.llm.language_id import UNKNOWN, identify_languages, learn_languages
from tillsight.llm.quality import GOOD_ENOUGH, learn_quality, score_quality
from tillsight.llm.samples import held_out
from tillsight.llm.simhash import drop_near_copies
from tillsight.session import run_dir


#: Mean probability of the likeliest language below which a text is taken for another language. About one
#: clean document in a thousand lies below it, and half or more of the texts in a language never learned,
#: fewer where it resembles a learned one.
SURE_ENOUGH = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that seem to be in none of the languages that `lang` names, and those without letters."""
    net = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    found = identify_languages(docs, net)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= SURE_ENOUGH)).select(docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of low quality, as learned from the labelled ones."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = learn_quality(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_quality(docs, model).where(F.col("score") >= GOOD_ENOUGH).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, and one row of each doc_id."""
    return drop_near_copies(docs).select(docs.columns)


def keep_clear_of_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item, or its parts in another order."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    coded = tokenize_corpus(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    intact = F.col("decoded") == F.coalesce("text", F.lit(""))
    return coded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), intact.alias("intact"))


STAGES = [
    ("language identification", keep_known_languages),
    ("quality", keep_good_texts),
    ("near copies", keep_one_of_near_copies),
    ("benchmark decontamination", keep_clear_of_benchmark),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs

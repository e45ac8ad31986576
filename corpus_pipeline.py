"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input directory.
All stages accept an empty DataFrame, and all but the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from freightloom.llm.frames import store
from freightloom.llm.jaccard_join import drop_near_duplicates
from freightloom.llm.mixing import mix_sources
from freightloom.llm.queries import (
    SOURCE_WEIGHTS,
    train_language_model,
    build_packing_layout,
    read_corpus_table,
)
from freightloom.llm.substring_dedup import drop_repeated_passages


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose language is identified with a probability of at least 0.5.

    Null texts and texts without letters are dropped. The model is trained on ``docs``, and
    documents without a ``lang`` label are classified like any other.
    """
    return train_language_model(docs).keep_identified(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per cluster.

    Rows with a null id are always kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages that also occur in a document with a smaller id.

    Documents emptied by the removal are dropped, and ``n_chars`` is recomputed. Rows that share
    an id count as one document, and rows with a null id keep their full text.
    """
    return drop_repeated_passages(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample each row zero to three times to match the target source weights.

    Null is treated as a source of its own.
    """
    return mix_sources(docs, SOURCE_WEIGHTS)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise all rows, including duplicates and null texts, and pack chunks into sequences."""
    return build_packing_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_target_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs

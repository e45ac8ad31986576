"""Corpus jobs that run each operator with its production settings on a directory of tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from freightloom.llm.embedding_dedup import embedding_components
from freightloom.llm.frames import is_in_fold
from freightloom.llm.jaccard_join import jaccard_components
from freightloom.llm.language_id import LanguageModel, fit_language_model
from freightloom.llm.lm_scoring import fit_text_model
from freightloom.llm.mixing import plan_mix
from freightloom.llm.packing import assemble_sequences, pack_pieces
from freightloom.llm.permutation_index import build_permutation_index
from freightloom.llm.quality import fit_quality_model
from freightloom.llm.substring_dedup import find_and_remove_passages
from freightloom.llm.tokens import tokenize_into_pieces
from freightloom.llm.url_filter import ALLOW, BLOCK, Rule, fit_url_model, classify_urls

SEQUENCE_LENGTH = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 0

NEIGHBOURS = 20
QUERY_STRIDE = 20

SOURCE_WEIGHTS = (5, 2, 1)
MIN_QUALITY = 0.3

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train the language identification model on an 80% split of the documents."""
    return fit_language_model(docs.where(~is_in_fold(0, 5)))


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_LENGTH, END_OF_DOCUMENT, by_word=True
    )


def build_packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's position in the training sequences, replacing its ids with a checksum."""
    pieces = tokenize_documents(docs, tokenizer_dir)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def classify_pages(pages: DataFrame, labelled_urls: DataFrame) -> DataFrame:
    """Classify each page using ``URL_RULES`` and a model trained on the labelled URLs."""
    classified = classify_urls(pages, fit_url_model(labelled_urls), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def run_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with its probability and a held-out flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = train_language_model(docs).predict(docs)
    return predictions.select(
        "doc_id", is_in_fold(0, 5).alias("held_out"), "lang_pred", "score"
    )


def run_packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the 2,048-token training sequences."""
    return build_packing_layout(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def run_training_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the packed training sequences, with their token ids and document start offsets."""
    pieces = tokenize_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return assemble_sequences(pack_pieces(pieces, SEQUENCE_LENGTH))


def run_embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each embedding's links and duplicate group within its label at 0.98 cosine similarity."""
    return embedding_components(read_corpus_table(spark, data_dir, "embeddings"))


def run_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top 20 by inner product, for each id divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.where(col("vec_id") % QUERY_STRIDE == 0)
    return build_permutation_index(embeddings).search(queries, NEIGHBOURS)


def run_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's near-duplicate group at 0.8 Jaccard similarity on 5-word shingles."""
    return jaccard_components(read_corpus_table(spark, data_dir, "documents"))


def run_url_verdicts(
    spark: SparkSession, data_dir: str, labelled_urls: str
) -> DataFrame:
    """Allow or block each page using rules and a Parquet training table of ``url``, ``blocked``."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return classify_pages(pages, spark.read.parquet(labelled_urls))


def run_text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under models trained on 6/7 of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = is_in_fold(2, 7)
    scores = fit_text_model(docs.where(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def run_passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    deduplicated = find_and_remove_passages(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select("doc.doc_id", "text", "removed_words", "passages")


def run_source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Count the words each document contributes to a 5:2:1 source mix capped at three epochs."""
    plan = plan_mix(
        read_corpus_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, seed=seed
    )
    sampled_words = (col("size") * col("repeats")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "repeats", "source"
    )


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on 80% of the labels."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = is_in_fold(0, 5)
    scored = fit_quality_model(docs.where(~held_out), labels.where(~held_out)).score(
        docs
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)

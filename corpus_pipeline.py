"""Corpus preprocessing: quality filtering, deduplication, decontamination, secret redaction and tokenization.

Each stage takes the session, the output of the previous stage, and the data directory.
All stages except the last preserve their input columns, regardless of column names. Every
stage accepts an empty DataFrame, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from touchline.llm.decontamination import drop_contaminated
from touchline.llm.files import tokenizer_path
from touchline.llm.jaccard_join import JaccardJoin
from touchline.llm.quality import filter_by_quality, train_quality
from touchline.llm.queries import (
    SENTENCEPIECE_MODEL_FILE,
    read_corpus_table,
    build_round_trip_digests,
    read_training_labels,
)
from touchline.llm.secret_scan import redact_secrets
from touchline.llm.sentence_pieces import SentencePieceTokenizer
from touchline.session import new_scratch_path
from touchline.sources.files import create_writer


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the ``labels`` table.

    Null text is scored as an empty string, and duplicate rows get the same decision. If there are
    no labels, all documents are kept.
    """
    return filter_by_quality(
        docs, train_quality(docs, read_training_labels(spark, sf_dir, "quality"))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest id per connected component.

    Documents are linked when the Jaccard similarity of their five-word shingles is at least 80%.
    Texts with no words are never treated as duplicates, and rows with a null id are always kept.
    """
    return JaccardJoin().keep_one(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` passage. Rows are checked independently; null text is kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` if present. No rows are dropped, and null text stays null."""
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, round-trip digests and SentencePiece ``ids`` (empty for null text) for each row."""
    tokenizer = SentencePieceTokenizer(spark, tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    return tokenizer.round_trip(docs).select(
        "doc_id", *build_round_trip_digests(), "ids"
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to shared scratch storage and reading it back."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        create_writer(result_df).parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{scratch_dir}/{name}")
    return docs

"""Predefined queries that run each operator on its full input table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from touchline.llm.decontamination import flag_contaminated
from touchline.llm.embedding_dedup import find_near_duplicate_vectors
from touchline.llm.files import tokenizer_path
from touchline.llm.jaccard_join import JaccardJoin
from touchline.llm.labels import in_fold
from touchline.llm.quality import score_quality, train_quality
from touchline.llm.secret_scan import scan_secrets
from touchline.llm.sentence_pieces import SentencePieceTokenizer
from touchline.llm.sharding import write_shards
from touchline.llm.suffix_dedup import SuffixArrayDeduplicator
from touchline.llm.token_store import TokenStore
from touchline.llm.toxicity import score_toxicity, train_toxicity
from touchline.session import new_scratch_path

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
NUM_SHARDS = 16
# For each label: the number of folds, and the fold that is held out from training.
HOLDOUT_FOLDS = {"quality": (3, 1), "toxic": (5, 0)}


def read_corpus_table(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    """Read ``<sf_dir>/<table_name>.parquet``."""
    return spark.read.parquet(f"{sf_dir}/{table_name}.parquet")


def read_training_labels(spark: SparkSession, sf_dir: str, label_col: str) -> DataFrame:
    """Read ``label_col`` from the ``labels`` table as ``label``, excluding the holdout fold."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    return labels.filter(~in_fold(*HOLDOUT_FOLDS[label_col])).select(
        "doc_id", col(label_col).alias("label")
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count within its label, and its connected component."""
    return find_near_duplicate_vectors(read_corpus_table(spark, sf_dir, "embeddings"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the quality classifier and score every document."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return _select_predictions(
        score_quality(
            docs, train_quality(docs, read_training_labels(spark, sf_dir, "quality"))
        ),
        "quality",
    )


def jaccard_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and its cluster of exact and near duplicates."""
    return JaccardJoin().components(read_corpus_table(spark, sf_dir, "documents"))


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's credentials: counts and a digest of the strong spans, and a list of all spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return scan_secrets(read_corpus_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        sha2(format_spans(F.filter("spans", lambda span: span.strong)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage."""
    docs, benchmark = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents to shuffled shards of equal row counts, and read back each one's shard and slot."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return write_shards(docs, new_scratch_path(spark, "shards"), NUM_SHARDS).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the toxicity classifier and score every document."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return _select_predictions(
        score_toxicity(
            docs, train_toxicity(docs, read_training_labels(spark, sf_dir, "toxic"))
        ),
        "toxic",
    )


def sentence_piece_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    tokenizer = SentencePieceTokenizer(spark, tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    return tokenizer.round_trip(read_corpus_table(spark, sf_dir, "documents")).select(
        "doc_id", *build_round_trip_digests()
    )


def build_round_trip_digests() -> list[Column]:
    """Build columns for the token count and the SHA-256 digests of ``ids`` and ``decoded``."""
    return [
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def stored_token_checksums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to a token store, and read back each one's location and checksum."""
    store = TokenStore(spark, new_scratch_path(spark, "tokens"))
    store.write(
        read_corpus_table(spark, sf_dir, "documents"),
        tokenizer_path(BYTE_TOKENIZER_FILE),
    )
    return store.checksums()


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 50+ bytes seen in an earlier document; return removal counts and a digest of the rest."""
    return (
        SuffixArrayDeduplicator()
        .remove_repeats(read_corpus_table(spark, sf_dir, "documents"))
        .selectExpr(
            "doc_id",
            "n_bytes",
            "n_bytes - length(kept) AS n_removed",
            "bigint(size(removed)) AS n_spans",
            "sha2(kept, 256) AS kept_sha256",
        )
    )


def _select_predictions(scores: DataFrame, label_col: str) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select(
        "doc_id",
        in_fold(*HOLDOUT_FOLDS[label_col]).alias("held_out"),
        "score",
        predicted,
    )

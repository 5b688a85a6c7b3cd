"""Select labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from touchline.llm.batches import select_id_and_text


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def sample_labelled_docs(
    docs_df: DataFrame, labels_df: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents with their ``label``, deterministically by a hash of ``doc_id``.

    ``labels_df`` must have ``doc_id`` and ``label`` columns. Labels other than 0 and 1 are ignored, and ids with
    conflicting labels are dropped. Documents are deduplicated by id, keeping the lexicographically greatest text.
    """
    texts_df = select_id_and_text(docs_df)
    valid_labels_df = (
        labels_df.selectExpr("bigint(doc_id) AS doc_id", "int(label) AS label")
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )
    matched_df = valid_labels_df.join(texts_df.select("doc_id").distinct(), "doc_id")
    sampled_df = matched_df.orderBy(xxhash64("doc_id")).limit(max_rows)
    return (
        texts_df.join(broadcast(sampled_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )

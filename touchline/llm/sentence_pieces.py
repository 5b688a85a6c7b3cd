"""SentencePiece encoding and decoding of full documents with BPE models."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from touchline.llm.batches import Columns, map_slices, cache_per_worker, valid_utf8_text
from touchline.llm.files import read_tokenizer
from touchline.llm.kernels.backtracking import BacktrackingEncoder
from touchline.llm.kernels.piece_model import SentencePieceModel

SLICE_BYTES = 4 * 2**20


class SentencePieceTokenizer:
    """Encodes and decodes DataFrames exactly as the sentencepiece library does, without BOS and EOS tokens.

    Rows are processed within their partitions, with no shuffle. Each Python worker builds its automaton
    once and caches encoded words. See ``SentencePieceModel`` for the supported models.

    Every input row produces one output row, even with a null or duplicate id. Null or empty text
    has no tokens, null or empty ``ids`` decode to an empty string, and long text is never
    truncated. Merges with equal scores are applied leftmost first. Other columns are ignored
    regardless of name, and empty input returns no rows.
    """

    def __init__(self, spark: SparkSession, model_path: str) -> None:
        model_bytes = read_tokenizer(spark, model_path)
        SentencePieceModel(model_bytes)
        self._encoder = cache_per_worker(
            spark,
            lambda serialized_model: BacktrackingEncoder(
                SentencePieceModel(serialized_model)
            ),
            model_bytes,
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize each text and return ``doc_id`` and the token ``ids``."""
        get_encoder = self._encoder
        return map_slices(
            _texts(docs),
            lambda doc_ids, texts: (doc_ids, get_encoder().encode(texts)),
            "doc_id long, ids array<int>",
            SLICE_BYTES,
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode ``ids`` and return ``doc_id`` and ``text``. Out-of-vocabulary ids raise an error."""
        get_encoder = self._encoder
        tokens_df = encoded_df.select(
            col("doc_id").cast("long"), col("ids").cast("array<int>")
        )
        return map_slices(
            tokens_df,
            lambda doc_ids, token_ids: (doc_ids, get_encoder().model.decode(token_ids)),
            "doc_id long, text string",
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode in one pass, returning ``doc_id``, ``ids`` and the ``decoded`` text."""
        get_encoder = self._encoder

        def encode_and_decode(doc_ids: pa.Array, texts: pa.Array) -> Columns:
            token_ids = get_encoder().encode(texts)
            return doc_ids, token_ids, get_encoder().model.decode(token_ids)

        return map_slices(
            _texts(docs),
            encode_and_decode,
            "doc_id long, ids array<int>, decoded string",
            SLICE_BYTES,
        )


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), valid_utf8_text())

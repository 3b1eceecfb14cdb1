"""SentencePiece encoding and decoding of whole texts, in the scan stage and without a shuffle."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, size

from edgelog.llm.piece_model import PieceModel
from edgelog.llm.texts import map_texts
from edgelog.llm.transducer import Decoder, Encoder, LazyDict

# Larger batches benefit from more repeated words, but use more memory.
BATCH_BYTES = 2**20


def encode(
    docs_df: DataFrame,
    model: PieceModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each row and return its id, ``n_tokens``, ``token_ids`` and ``round_trip`` flag.

    ``round_trip`` is true if the ids decode to the original text. It is false where encoding is
    lossy: for normalised or unknown characters, or the block character that represents a space.
    Null and empty texts have no tokens. No control pieces are added, and literal occurrences of
    them are treated as ordinary text. Each input row produces one output row, even if its id is
    null or duplicated. Other columns are ignored.
    """
    # Each task compiles the transducers lazily, on its first text.
    transducers = LazyDict(lambda transducer_cls: transducer_cls(model))

    def encode_batch(texts: list[bytes]) -> pa.Array:
        encoder = transducers[Encoder]
        decoder = transducers[Decoder]
        batch_ids = encoder.encode(texts)
        round_trip = [
            decoder.decode(ids).encode() == text for ids, text in zip(batch_ids, texts)
        ]
        id_lists = pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, batch_ids)]), np.concatenate(batch_ids)
        )
        return pa.StructArray.from_arrays(
            [id_lists, pa.array(round_trip)], ["token_ids", "round_trip"]
        )

    schema = "token_ids array<int>, round_trip boolean"
    encoded = map_texts(text_column, encode_batch, schema, BATCH_BYTES)
    return docs_df.select(id_column, encoded.alias("encoded")).select(
        id_column,
        size("encoded.token_ids").cast("bigint").alias("n_tokens"),
        "encoded.*",
    )


def decode(
    encoded_df: DataFrame,
    model: PieceModel,
    id_column: str = "doc_id",
    ids_column: str = "token_ids",
) -> DataFrame:
    """Return each row's id and decoded ``text``.

    The text is null if the token list is null, or if any token id is null or out of range.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(model)
        for batch in batches:
            id_lists = (ids.values for ids in batch)
            texts = (
                (
                    None
                    if ids is None or ids.null_count
                    else decoder.decode(ids.to_numpy())
                )
                for ids in id_lists
            )
            yield pa.array(texts, pa.string())

    text = arrow_udf(decode_batches, "string")(ids_column)
    return encoded_df.select(id_column, text.alias("text"))

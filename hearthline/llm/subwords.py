"""SentencePiece encoding with sampled segmentations, and decoding. Both run row by row, without a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, size, xxhash64

from hearthline.llm.execution import apply_arrow_kernel
from hearthline.llm.expressions import text_or_empty, unused_prefix
from hearthline.llm.piece_lattice import PieceModel


def encode(
    documents: DataFrame,
    model: PieceModel,
    alpha: float = 0.5,
    seed: int = 0,
    key: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add ``piece_ids``, ``n_pieces`` and ``lossless``, which is true if the ids decode to the original text.

    Segmentations are sampled uniformly when ``alpha`` is 0; larger values favour the most likely one. Sampling is
    seeded by ``seed`` and the ``key`` columns, so it is deterministic across reruns, retries and partitionings.
    Rows with the same text and key, including null keys, get the same ids. A null or empty text has no pieces.
    """

    def sample_segmentations(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        ids = model.sample(texts, seeds.to_numpy(), alpha)
        lossless = pc.equal(model.decode(ids), texts.cast(pa.large_binary()))
        return pa.StructArray.from_arrays([ids, lossless], ["ids", "lossless"])

    seeds = xxhash64(lit(seed).cast("long"), *key)
    temp_col_name = f"{unused_prefix(documents)}sample"
    sampled = col(temp_col_name)
    return (
        documents.withColumn(
            temp_col_name,
            apply_arrow_kernel(
                sample_segmentations,
                "ids array<int>, lossless boolean",
                text_or_empty(),
                seeds,
            ),
        )
        .withColumns(
            {
                "piece_ids": sampled["ids"],
                "n_pieces": size(sampled["ids"]),
                "lossless": sampled["lossless"],
            }
        )
        .drop(temp_col_name)
    )


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``piece_ids`` into a ``text`` column. A null list gives an empty string; invalid UTF-8 becomes U+FFFD."""
    decoded = apply_arrow_kernel(
        lambda ids: model.decode(ids).cast(pa.binary()), "binary", col("piece_ids")
    )
    return df.withColumn("text", make_valid_utf8(decoded.cast("string")))

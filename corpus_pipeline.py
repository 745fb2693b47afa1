"""Prepare training data from raw documents: filter toxic text, deduplicate, redact secrets, mix sources and tokenize.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUT

``DATA_DIR`` contains the tables ``documents`` (doc_id, text, lang, source, n_chars) and ``labels`` (doc_id, toxic).
Each stage consumes the full output of the previous one, and all but the last preserve their input columns. Every
stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, when

from hearthline.llm import jobs, near_duplicates, secret_scan, subwords
from hearthline.llm.execution import repartition_if_small, stage_bulk
from hearthline.llm.expressions import unused_prefix
from hearthline.llm.piece_lattice import PieceModel
from hearthline.session import build_session
from hearthline.sources.scratch import unstage
from hearthline.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more, keeping null and empty texts.

    The model is trained on the documents and labels in ``sf_dir``, so it is the same for any subset of the corpus.
    If there are no toxic labels, nothing is dropped.
    """
    model = jobs.fit_toxicity_from_labels(
        jobs.read_documents(spark, sf_dir), read_table(spark, sf_dir, "labels")
    )
    return model.drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group.

    Null and empty texts form a single group. Rows with a null id are kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``. No rows are dropped, and rows without secrets are unchanged."""
    original_length_col = f"{unused_prefix(docs)}length"
    masked_df = secret_scan.redact_secrets(
        docs.withColumn(original_length_col, F.length("text")),
        secret_scan.build_guess_estimator(docs),
    )
    length = F.length("text")
    return masked_df.withColumn(
        "n_chars",
        when(length != col(original_length_col), length).otherwise(col("n_chars")),
    ).drop(original_length_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0, 1 or 2 times according to the default mixture. Null is treated as a separate source."""
    return jobs.plan_default_mixture(docs).apply(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row with a sampled segmentation. Repeated documents are indexed by ``copy`` and sampled separately.

    Null or empty text produces no pieces. Any other input columns are dropped.
    """
    copy_counts_df = docs.groupBy("doc_id", "lang", "source", "text").count()
    copies_df = copy_counts_df.withColumn(
        "copy", explode(sequence(lit(0), col("count") - 1))
    )
    encoded_df = subwords.encode(copies_df, PieceModel(), key=("doc_id", "copy"))
    return encoded_df.select(
        "doc_id", "copy", "lang", "source", "piece_ids", "n_pieces", "lossless"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, writing each result as Parquet to the shared directory for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (_, transform) in enumerate(STAGES):
        previous_docs = docs
        docs = stage_bulk(transform(spark, repartition_if_small(docs), sf_dir))
        if stage_index:
            unstage(previous_docs)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument("data_dir", metavar="DATA_DIR")
    parser.add_argument("out", metavar="OUT", help="a new folder for the result")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.out)

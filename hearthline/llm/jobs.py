"""Jobs that run each operator with its production parameters on all documents in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    avg,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from hearthline.llm import (
    language_model,
    mixing,
    near_duplicates,
    quality,
    secret_scan,
    sharding,
    simhash,
    subwords,
    toxicity,
    training_order,
)
from hearthline.llm.byte_bpe import ByteBpe
from hearthline.llm.execution import repartition_if_small
from hearthline.llm.expressions import text_or_empty
from hearthline.llm.piece_lattice import PieceModel
from hearthline.sources.scratch import new_scratch_path, stage
from hearthline.sources.tables import read_table


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def document_fingerprints(
    spark: SparkSession, data_dir: str, radius: int = 3
) -> DataFrame:
    """Return each document's SimHash, its neighbour count and the first document in its neighbourhood.

    Neighbours are the other documents within Hamming distance ``radius``.
    """
    return simhash.with_neighbour_stats(
        stage(simhash.compute_fingerprints(read_documents(spark, data_dir))), radius
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, a too-short-or-repetitive flag, and whether it passes all quality rules."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = quality.RULES["too_short"](n_words) | quality.RULES[
        "repeated_phrases"
    ](n_repeat_words, n_words)
    rule_results = quality.apply_quality_rules(
        read_documents(spark, data_dir), report=count_cols
    )
    return rule_results.select(
        "doc_id", *count_cols, base_failed.alias("base_failed"), "kept"
    )


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign each document a position in byte-balanced shards, with a checksum of its text after sharding.

    ``law`` names the balancing metric. ``grown_shard`` is null because changing the shard count requires a new sort.
    """
    return sharding.shard_by_bytes(
        read_table(spark, data_dir, "documents"), shards
    ).select(
        "doc_id",
        "size",
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def plan_default_mixture(documents: DataFrame) -> mixing.Mixture:
    """Plan a mixture 1.5 times the corpus size, with cyclic source weights 3, 1, 2 and at most two epochs each."""
    return mixing.plan_mixture(
        documents,
        mixing.assign_cyclic_weights(documents, (3, 1, 2)),
        budget=1.5,
        max_epochs=2,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the default mixture, with its source's size and target."""
    return plan_default_mixture(read_documents(spark, data_dir)).repetitions()


def training_shards(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    key: str = "epoch 0",
    tokenizer: str | None = None,
) -> DataFrame:
    """Write the corpus as shuffled token sequences in fixed-stride shards, and return their index."""
    output_dir = (
        f"{out}/token_shards" if out else new_scratch_path(spark, "token-shards")
    )
    return training_order.write_training_shards(
        read_table(spark, data_dir, "documents"), output_dir, key, ByteBpe(tokenizer)
    )


def near_duplicate_classes(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Cluster exact and near-duplicate documents by the weighted Jaccard similarity of five-word shingles."""
    return near_duplicates.cluster_near_duplicates(
        read_documents(spark, data_dir), threshold
    )


def sampled_pieces(
    spark: SparkSession, data_dir: str, seed: int = 0, tokenizer: str | None = None
) -> DataFrame:
    """Sample a SentencePiece segmentation of each document and report whether it decodes to the original text."""
    encoded = subwords.encode(
        read_documents(spark, data_dir), PieceModel(tokenizer), seed=seed
    )
    return encoded.select("doc_id", "piece_ids", "n_pieces", "lossless")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log-probability under trigram and unigram models trained on six sevenths of the corpus."""
    model, corpus = language_model.train(
        read_documents(spark, data_dir), is_training=_fold_id(7) != 2
    )
    return language_model.score(corpus, model).select(
        "doc_id",
        (~col("is_training")).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def fit_toxicity_from_labels(
    documents: DataFrame, labels: DataFrame
) -> toxicity.ToxicityModel:
    """Fit a model with the documents labelled toxic as positives. Other labels only contribute to the class prior."""
    is_toxic = col("toxic") == 1
    prior = labels.agg(avg(is_toxic.cast("int"))).first()[0]
    return toxicity.fit_toxicity(documents, labels.filter(is_toxic), prior or 0.0)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training for evaluation."""
    documents = read_documents(spark, data_dir)
    is_held_out = _fold_id(5) == 0
    model = fit_toxicity_from_labels(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    score = col("toxicity")
    return model.score(documents).select(
        "doc_id",
        is_held_out.alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of each document's secrets, with counts and a digest of the fixed-pattern spans.

    Secret values are never returned. A fixed-pattern span covers the full match, including the name in an assignment.
    """
    documents = read_documents(spark, data_dir)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def expand_to_full_match(span: Column) -> Column:
        start = span["start"] - span["lead"]
        rank = array_position(lit(list(secret_scan.SECRET_KINDS)), span["kind"])
        return struct(
            start.alias("start"),
            rank.alias("rank"),
            span["end"].alias("end"),
            span["kind"].alias("kind"),
        )

    def format_spans(spans: Column) -> Column:
        matches = sort_array(transform(spans, expand_to_full_match))
        entries = transform(
            matches,
            lambda match: concat_ws(":", match["kind"], match["start"], match["end"]),
        )
        return array_join(entries, ",")

    return secret_scan.scan_secrets(
        documents, secret_scan.build_guess_estimator(documents)
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.SECRET_PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*secret_scan.SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def _fold_id(n_folds: int) -> Column:
    """Assign a fold from the CRC32 of ``doc_id``, so other tools can reproduce the split."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


JOBS = {
    job.__name__: job
    for job in (
        document_fingerprints,
        training_shards,
        quality_verdicts,
        near_duplicate_classes,
        sampled_pieces,
        balanced_shards,
        source_mix,
        language_model_scores,
        toxicity_scores,
        secret_findings,
    )
}

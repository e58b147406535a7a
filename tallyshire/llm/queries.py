"""Queries that run each operator with production settings on a full table of a corpus directory.

A corpus directory contains ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding), each as ``<name>.parquet``.
The reports return digests instead of full texts, so that two runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshire.llm.corpus import read_corpus_table, read_labels, sanitized_text
from tallyshire.llm.decontamination import find_contamination
from tallyshire.llm.jaccard_join import jaccard_components
from tallyshire.llm.neighbours import build_index, search_index
from tallyshire.llm.packing import PackingSettings, pack_pieces
from tallyshire.llm.quality import fit_quality_model
from tallyshire.llm.secret_scan import SECRET_FORMATS, SECRET_KINDS, scan_secrets
from tallyshire.llm.substring_dedup import remove_repeated_words
from tallyshire.llm.tokens import tokenize_to_pieces
from tallyshire.llm.toxicity import TOXICITY_THRESHOLD, score_toxicity

QUALITY_THRESHOLD = 0.5
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the labels from training."""
    held_out = _in_fold(2, of=4)
    labels = read_labels(spark, data_dir, "toxic").filter(~held_out)
    scores = score_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)
    return scores.select(
        "doc_id", held_out, "score", _predicted_label(TOXICITY_THRESHOLD)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out a third of the labels from training."""
    held_out = _in_fold(1, of=3)
    size_class = F.floor(F.log2(F.octet_length(sanitized_text()) + 1))
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "size_class", size_class
    )
    labels = read_labels(spark, data_dir, "quality").filter(~held_out)
    scores = fit_quality_model(docs, labels, metadata=["size_class"]).score(docs)
    return scores.select(
        "doc_id", held_out, "score", _predicted_label(QUALITY_THRESHOLD)
    )


def repeated_words_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 13-word windows that occur in an earlier document."""
    deduplicated_df = remove_repeated_words(
        read_corpus_table(spark, data_dir, "documents"), window=13
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at 85% Jaccard similarity of 4-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    components_df = jaccard_components(docs, n=4, threshold=0.85)
    return components_df.select(
        "doc_id", "n_shingles", "component_id", "component_size"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count and highest LCS share."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("bigint").alias("n_items"),
        F.coalesce(F.array_max("matches.lcs_share"), F.lit(0.0)).alias("lcs_share"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document piece when packed into 1,024-token sequences."""
    return build_packing_plan(read_corpus_table(spark, data_dir, "documents"))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return the extent, token id checksum, sequence and offset of each piece of ``docs``."""
    return pack_pieces(
        _build_checksummed_pieces(docs).drop("ids"), PackingSettings(SEQUENCE_TOKENS)
    )


def build_packed_tokens(docs: DataFrame) -> DataFrame:
    """Like `build_packing_plan`, but keep each piece's token ``ids`` for `assemble_sequences`."""
    return pack_pieces(
        _build_checksummed_pieces(docs), PackingSettings(SEQUENCE_TOKENS)
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and digest of fixed-format secrets, and all detected spans.

    A fixed-format span covers the whole match, so an assignment's span includes the key name.
    """
    format_kinds = [kind for kind, _, _ in SECRET_FORMATS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def to_sortable_span(finding: Column) -> Column:
        span = F.concat_ws(":", finding.kind, finding.match_start, finding.end).alias(
            "span"
        )
        rank = F.array_position(F.lit(list(SECRET_KINDS)), finding.kind)
        return F.struct(finding.match_start, rank, finding.end, span)

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(findings, to_sortable_span))["span"], ","
        )

    return scan_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in format_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*format_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
        F.array_max("findings.log10_guesses").alias("max_log10_guesses"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product of each vector whose id is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return search_index(build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20)


def _build_checksummed_pieces(docs: DataFrame) -> DataFrame:
    pieces = tokenize_to_pieces(docs, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of == fold).alias("held_out")


def _predicted_label(threshold: float) -> Column:
    return (F.col("score") >= threshold).cast("int").alias("predicted")

"""Toxicity scoring by a weighted k-nearest-neighbour vote over labelled examples.

With the full vocabulary, similarity is dominated by language and topic, and a few insults are
outweighed by hundreds of other words. The TF-IDF vectors therefore use only the words and stems
associated with the label. One pass counts those terms in every text, document frequencies come from
all documents, and each task searches its own copy of an index over a bounded number of examples.
Near-duplicates with the same label count as one example for term selection and calibration.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshire.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    from_list_array,
    offsets_to_row_indices,
    find_runs,
    sigmoid,
    to_list_array,
)
from tallyshire.llm.block_max import BlockMaxIndex
from tallyshire.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    select_labelled_examples,
    select_keyed_texts,
    sample_labels,
    filter_by_keys,
    store,
)
from tallyshire.llm.near_copies import group_near_duplicates, sketch_texts
from tallyshire.llm.texts import (
    iter_chunks,
    lookup_term_ids,
    terms_with_prefixes,
    expand_with_stems,
)

TOXICITY_THRESHOLD = 0.3
# G-test critical values for p = 1e-3 and p = 1e-6.
WEAK_ASSOCIATION, STRONG_ASSOCIATION = 10.8, 23.9
# Minimum number of toxic examples a term must match, both overall and per false positive it adds.
MIN_SUPPORT = 3
# A toxic example that matches this many selected terms is considered fully covered.
AMPLE_TERMS = 4
# One in this many examples is held out from term selection to keep the calibration unbiased.
CALIBRATION_SAMPLE_MODULUS = 5
# Weight of the prior (the overall toxic rate), which is added to the neighbours' votes.
PRIOR_WEIGHT = 1.0

_SKETCHES_SCHEMA = f"{KEY_SCHEMA}, label int, sketch binary"
_GROUPS_SCHEMA = f"{KEY_SCHEMA}, label int, group bigint, has_copies boolean"
_COUNTS_SCHEMA = f"{KEY_SCHEMA}, terms array<int>, counts array<int>"
_SCORES_SCHEMA = f"""{KEY_SCHEMA}, score double,
    evidence array<struct<doc_id: bigint, label: int, cosine: double>>"""


@dataclass(frozen=True)
class ToxicitySettings:
    """Maximum number of labelled examples (which caps the index size) and of voting neighbours."""

    max_examples: int = 40_000
    neighbours: int = 15


def score_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Return each row's key, ``score`` (the probability of label 1) and supporting ``evidence``.

    ``labels`` (doc_id, label) covers a subset of ``docs``. The evidence lists the nearest examples
    by exact cosine similarity, with ties broken by the smaller id. A score depends only on the full
    text, so duplicate rows score the same. Texts that share no term with any example, including
    null and empty texts, have no evidence and all get the same score. Without labels, all scores
    are 0.
    """
    texts = select_keyed_texts(docs)
    is_calibration = (F.xxhash64("doc_id") % CALIBRATION_SAMPLE_MODULUS == 0).alias(
        "calibrates"
    )
    sampled_labels = store(sample_labels(texts, labels, settings.max_examples))
    groups = _group_duplicate_examples(
        texts.join(F.broadcast(sampled_labels), "doc_id")
    )
    training_examples = texts.join(
        F.broadcast(groups.filter(~is_calibration)), list(KEY_COLUMNS)
    )
    vocabulary, g_statistics = _rank_toxic_terms(training_examples)

    term_counts = store(
        texts.mapInArrow(partial(_count_terms, vocabulary), _COUNTS_SCHEMA)
    )
    grouped = select_labelled_examples(term_counts, sampled_labels).join(
        F.broadcast(groups.drop("label")), list(KEY_COLUMNS)
    )
    examples = grouped.select("*", is_calibration).toArrow().sort_by("doc_id")
    holdout = _deduplicate_by_group(examples.filter(pc.field("calibrates")))
    idf = _compute_idf(term_counts, len(vocabulary))
    idf *= _non_redundant_term_mask(
        examples.filter(~pc.field("calibrates")), g_statistics
    )
    build_index = partial(_KnnIndex, examples, idf, settings.neighbours)
    calibration = _calibrate(
        build_index().vote(holdout)[0], holdout["label"].to_numpy()
    )
    return term_counts.mapInArrow(
        partial(_score, build_index, calibration), _SCORES_SCHEMA
    )


def drop_toxic(
    docs: DataFrame, labels: DataFrame, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Drop the rows of ``docs`` that score at least ``threshold``, keeping all columns."""
    toxic_docs = score_toxicity(docs, labels).filter(F.col("score") >= threshold)
    return filter_by_keys(docs, toxic_docs, "left_anti")


def _group_duplicate_examples(examples: DataFrame) -> DataFrame:
    """Return each key's label, same-label near-duplicate ``group`` and ``has_copies`` flag."""
    sketches = examples.mapInArrow(sketch_texts, _SKETCHES_SCHEMA)
    table = sketches.groupBy(*sketches.columns).count().toArrow()
    table = table.sort_by([(name, "ascending") for name in KEY_COLUMNS])
    group_ids = group_near_duplicates(table["sketch"], table["label"].to_numpy())
    has_duplicates = np.bincount(group_ids, table["count"].to_numpy())[group_ids] > 1
    columns = {name: table[name] for name in (*KEY_COLUMNS, "label")}
    groups = pa.table({**columns, "group": group_ids, "has_copies": has_duplicates})
    return examples.sparkSession.createDataFrame(groups, _GROUPS_SCHEMA)


def _deduplicate_by_group(examples: pa.Table) -> pa.Table:
    return examples.take(np.unique(examples["group"].to_numpy(), return_index=True)[1])


def _rank_toxic_terms(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms associated with label 1, by descending purity, and their G statistics."""

    def deduplicated_sum(name: str) -> Column:
        return (
            F.when(F.col("copied") == 0, F.sum(name))
            .otherwise(F.sign(F.max(name)))
            .alias(name)
        )

    term_stats = store(
        examples.mapInArrow(
            _count_terms_by_label,
            "term bigint, copied bigint, hits bigint, uses bigint",
        )
        .groupBy("term", "copied")
        .agg(deduplicated_sum("hits"), deduplicated_sum("uses"))
        .groupBy("term")
        .agg(F.sum("hits").alias("hits"), F.sum("uses").alias("uses"))
        .filter(F.col("uses") >= MIN_SUPPORT)
    )
    base_rate = term_stats.selectExpr("coalesce(sum(hits) / sum(uses), 0)").first()[0]

    def g_component(observed: Column, expected: Column) -> Column:
        return F.zeroifnull(2 * observed * F.log(F.try_divide(observed, expected)))

    hits, uses = F.col("hits"), F.col("uses")
    g_statistic = g_component(hits, uses * base_rate) + g_component(
        uses - hits, uses * (1 - base_rate)
    )
    # A term's toxic rate must exceed the midpoint between the base rate and 1.
    toxic_terms = (
        term_stats.filter(
            (2 * hits > uses * (1 + base_rate)) & (g_statistic >= WEAK_ASSOCIATION)
        )
        .select(
            "term",
            g_statistic.alias("association"),
            (hits / (uses + 2)).alias("purity"),
        )
        .toArrow()
        .sort_by([(name, "descending") for name in ("purity", "association", "term")])
    )
    return (
        toxic_terms["term"].to_numpy().view(np.uint64),
        toxic_terms["association"].to_numpy(),
    )


def _count_terms_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count each term's total (``uses``) and toxic (``hits``) occurrences per chunk.

    A word counts once per near-duplicate group. ``copied`` is a (word, group) deduplication key
    if other chunks may contain the same occurrence, and 0 otherwise.
    """
    for chunk in iter_chunks(batches, 2**21):
        (hashes, offsets), prefixes = terms_with_prefixes(chunk["text"])
        row_indices = offsets_to_row_indices(offsets)
        group_ids = chunk["group"].to_numpy().view(np.uint64)
        pair_keys, first_indices = np.unique(
            hashes + group_ids[row_indices] * GOLDEN_GAMMA, return_index=True
        )
        dedup_keys = (
            pair_keys.view(np.int64)
            * np.asarray(chunk["has_copies"])[row_indices[first_indices]]
        )
        term_hashes, word_indices = expand_with_stems(
            hashes[first_indices], prefixes[first_indices]
        )
        occurrences = {
            "term": term_hashes.view(np.int64),
            "copied": dedup_keys[word_indices],
            "label": chunk["label"].take(row_indices[first_indices][word_indices]),
        }
        counts = pa.table(occurrences).group_by(["term", "copied"], use_threads=False)
        counts = counts.aggregate([("label", "sum"), ("label", "count")])
        yield from counts.rename_columns(
            ["term", "copied", "hits", "uses"]
        ).to_batches()


def _count_terms(
    vocabulary: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        (hashes, offsets), prefixes = terms_with_prefixes(chunk["text"])
        term_hashes, word_indices = expand_with_stems(hashes, prefixes)
        term_ids = lookup_term_ids(term_hashes, vocabulary)
        in_vocab = np.flatnonzero(term_ids < len(vocabulary))
        row_term_keys = np.sort(
            offsets_to_row_indices(offsets)[word_indices[in_vocab]] << 32
            | term_ids[in_vocab]
        )
        starts, counts = find_runs(row_term_keys)
        offsets = np.searchsorted(
            row_term_keys[starts] >> 32, np.arange(len(chunk) + 1)
        )
        yield (
            chunk.select(KEY_COLUMNS)
            .append_column(
                "terms", to_list_array(row_term_keys[starts].astype(np.int32), offsets)
            )
            .append_column("counts", to_list_array(counts.astype(np.int32), offsets))
        )


def _compute_idf(term_counts: DataFrame, vocab_size: int) -> np.ndarray:
    doc_counts = (
        term_counts.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_freq = np.bincount(
        doc_counts["term"].to_numpy(), doc_counts["count"].to_numpy(), vocab_size
    )
    return np.log((1 + term_counts.count()) / (1 + doc_freq)) + 1


def _non_redundant_term_mask(
    examples: pa.Table, g_statistics: np.ndarray
) -> np.ndarray:
    """Greedily select, in rank order, the terms that earlier selections do not make redundant.

    Every word of a passage quoted by many toxic texts correlates with the label, as does an overly
    short stem. These are detected from the groups in which they occur without the earlier terms.
    """
    term_ids, offsets = from_list_array(examples["terms"])
    group_ids = np.unique(examples["group"].to_numpy(), return_inverse=True)[1]
    term_group_keys = np.unique(
        term_ids.astype(np.int64) << 32 | group_ids[offsets_to_row_indices(offsets)]
    )
    end_offsets = np.bincount(
        term_group_keys >> 32, minlength=len(g_statistics)
    ).cumsum()
    groups_by_term = np.split(term_group_keys & 0xFFFFFFFF, end_offsets)
    is_toxic = _deduplicate_by_group(examples)["label"].to_numpy() == 1
    mask = np.zeros(len(g_statistics), bool)
    coverage = np.zeros(len(is_toxic), np.int64)
    for term_id, (groups, g_statistic) in enumerate(zip(groups_by_term, g_statistics)):
        toxic_coverage = coverage[groups[is_toxic[groups]]]
        new_false_positives = (coverage[groups[~is_toxic[groups]]] == 0).sum()
        if g_statistic >= STRONG_ASSOCIATION:
            mask[term_id] = (toxic_coverage < AMPLE_TERMS).any() and (
                toxic_coverage == 0
            ).sum() >= MIN_SUPPORT * new_false_positives
        else:
            mask[term_id] = (toxic_coverage < 2).sum() >= MIN_SUPPORT * (
                1 + new_false_positives
            )
        coverage[groups] += mask[term_id]
    return mask


class _KnnIndex:
    """A nearest-neighbour index over the examples' L2-normalised TF-IDF vectors."""

    def __init__(self, examples: pa.Table, idf: np.ndarray, neighbours: int) -> None:
        self.idf, self.neighbours = idf, neighbours
        labels = examples["label"].to_numpy()
        group_labels = _deduplicate_by_group(examples.select(["group", "label"]))[
            "label"
        ].to_numpy()
        self.prior = group_labels.sum() / max(len(group_labels), 1)
        term_ids, weights, offsets = self._vectors(examples)
        has_terms = np.diff(offsets) > 0
        self.ids = examples["doc_id"].to_numpy()[has_terms]
        self.labels = labels[has_terms]
        self.index = BlockMaxIndex(term_ids, weights, np.unique(offsets), len(idf))

    def vote(
        self, term_counts: pa.Table | pa.RecordBatch
    ) -> tuple[np.ndarray, pa.Array]:
        """Return each row's vote log-odds, weighted by squared cosine, and its neighbours."""
        term_ids, weights, offsets = self._vectors(term_counts)
        nearest = [(np.empty(0, np.int64), np.empty(0))] * (len(term_counts) + 1)
        for row in np.flatnonzero(np.diff(offsets)):
            row_slice = slice(offsets[row], offsets[row + 1])
            nearest[row] = self.index.nearest(
                term_ids[row_slice], weights[row_slice], self.neighbours
            )
        neighbour_indices, cosines = map(np.concatenate, zip(*nearest))
        offsets = lengths_to_offsets([len(indices) for indices, _ in nearest[:-1]])

        def sum_votes(in_class: np.ndarray, prior: float) -> np.ndarray:
            votes = np.bincount(
                offsets_to_row_indices(offsets), in_class * cosines**2, len(term_counts)
            )
            return np.maximum(votes + PRIOR_WEIGHT * prior, 1e-30)

        labels = self.labels[neighbour_indices]
        odds = sum_votes(labels, self.prior) / sum_votes(1 - labels, 1 - self.prior)
        fields = self.ids[neighbour_indices], labels, cosines
        evidence = pa.StructArray.from_arrays(fields, ["doc_id", "label", "cosine"])
        return np.log(odds), to_list_array(evidence, offsets)

    def _vectors(
        self, term_counts: pa.Table | pa.RecordBatch
    ) -> tuple[np.ndarray, ...]:
        (term_ids, offsets), (counts, _) = from_list_array(
            term_counts["terms"]
        ), from_list_array(term_counts["counts"])
        weights = (1 + np.log(counts)) * self.idf[term_ids]
        nonzero = weights > 0
        term_ids = term_ids[nonzero]
        weights = weights[nonzero]
        offsets = lengths_to_offsets(nonzero)[offsets]
        row_indices = offsets_to_row_indices(offsets)
        return (
            term_ids,
            weights / np.sqrt(np.bincount(row_indices, weights**2))[row_indices],
            offsets,
        )


def _calibrate(log_odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept for Platt scaling, regularised toward the identity mapping."""
    design = np.column_stack([log_odds, np.ones(len(labels))])
    identity_params = np.array([1.0, 0.0])

    def loss(params: np.ndarray) -> float:
        margins = design @ params
        log_loss = np.sum(np.logaddexp(0, margins) - labels * margins)
        return log_loss + sum((params - identity_params) ** 2) / 2

    params = identity_params
    for _ in range(25):
        probabilities = sigmoid(design @ params)
        hessian = design.T * (probabilities * (1 - probabilities)) @ design + np.eye(2)
        step = np.linalg.solve(
            hessian, design.T @ (probabilities - labels) + params - identity_params
        )
        params = min((params - step / 2**halvings for halvings in range(8)), key=loss)
    return params


def _score(
    make_voters: partial, calibration: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    knn_index, (slope, intercept) = make_voters(), calibration
    for batch in batches:
        log_odds, evidence = knn_index.vote(batch)
        scored = batch.select(KEY_COLUMNS).append_column(
            "score", sigmoid(slope * log_odds + intercept)
        )
        yield scored.append_column("evidence", evidence)

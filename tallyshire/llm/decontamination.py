"""Benchmark decontamination: find documents that contain an item, verbatim or paraphrased.

The corpus is read once and stored as term IDs from the benchmark vocabulary. Document and item
passages are projected into a latent semantic space and compared in batches by cosine similarity.
Each candidate is then verified on its terms, using the longest common subsequence (LCS) and
whether the item's answer appears nearby. No text is shuffled.

Surrounding text lowers the cosine similarity of a short item, and so does a large benchmark.
Exact index lookups therefore add as candidates all windows that contain enough of an item's IDF
weight, its answer, or a long n-gram from it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyshire.llm.arrays import from_binary_array, to_binary_array
from tallyshire.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    select_keyed_texts,
    filter_by_keys,
    store,
    sanitized_text,
    join_findings,
)
from tallyshire.llm.latent import (
    SEGMENT_TERMS,
    Passages,
    fit_projection,
    compute_idf,
    normalize_rows,
)
from tallyshire.llm.term_hits import PhraseIndex, WeightIndex
from tallyshire.llm.texts import iter_chunks, lookup_term_ids, terms

# Number of trailing terms used as the answer when an item has none.
CLOSING_TERMS = 5
_COSINE_BATCH_SIZE = 2**19
_MATCH_TYPES = {
    "item_id": pa.int64(),
    "position": pa.int64(),
    "cosine": pa.float64(),
    "lcs_share": pa.float64(),
    "has_answer": pa.bool_(),
}
_MATCHES_SCHEMA = f"""{KEY_SCHEMA},
    item_id bigint, position bigint, cosine double, lcs_share double, has_answer boolean"""


@dataclass(frozen=True)
class ContaminationSettings:
    """Match thresholds and size limits for the contamination search.

    A document window matches an item if it contains ``min_share`` of both the item's terms (in
    order) and its IDF weight, or ``min_share_with_answer`` of both plus the verbatim answer, or
    ``min_run`` consecutive terms of the item regardless of share. Items with fewer than
    ``min_terms`` terms would match by chance and are ignored. A benchmark larger than
    ``bytes_per_search`` is searched in chunks, which bounds the data collected to the driver and
    sent to each task.
    """

    min_cosine: float = 0.5
    min_share: float = 0.6
    min_share_with_answer: float = 0.4
    min_terms: int = 5
    rank: int = 128
    svd_passes: int = 1
    bytes_per_search: int = 2**20
    min_run: int = 13


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    answer: str | None = None,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the ``matches`` for each row of ``docs``.

    ``benchmark`` needs an integer ``item_id``, a ``text`` and, optionally, the column named by
    ``answer``. Each match has the item ID, the ``position`` (term offset) of the matching passage,
    ``cosine``, ``lcs_share`` and ``has_answer``. Case and punctuation are ignored. Null or empty
    texts and items never match, and duplicate rows get identical results.
    """
    matches_df = (
        _find_matches(docs, benchmark, answer, settings)
        .groupBy(*KEY_COLUMNS)
        .agg(F.array_sort(F.collect_set(F.struct(*_MATCH_TYPES))).alias("matches"))
    )
    return join_findings(select_keyed_texts(docs).drop("text"), matches_df).select(
        "doc_id",
        F.isnotnull("matches").alias("contaminated"),
        F.coalesce("matches", F.array()).alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    answer: str | None = None,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Drop the rows of ``docs`` that `find_contamination` flags, keeping all columns."""
    return filter_by_keys(
        docs, _find_matches(docs, benchmark, answer, settings), "left_anti"
    )


def longest_common_subsequence(first: list[int], second: list[int]) -> int:
    """Return the LCS length, packing each DP table row into one integer's bits (Hyyrö, 2004)."""
    position_masks: dict[int, int] = {}
    for position, term in enumerate(first):
        position_masks[term] = position_masks.get(term, 0) | 1 << position
    row = all_ones = (1 << len(first)) - 1
    for mask in filter(None, map(position_masks.get, second)):
        matched = row & mask
        row = (row + matched | row - matched) & all_ones
    return len(first) - row.bit_count()


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    answer: str | None,
    settings: ContaminationSettings,
) -> DataFrame:
    answer_col = (
        F.coalesce(F.col(answer).cast("string"), F.lit("")) if answer else F.lit("")
    )
    columns = (
        F.col("item_id").cast("bigint"),
        sanitized_text().alias("text"),
        answer_col.alias("answer"),
    )
    items_df = benchmark.select(*columns).distinct()
    total_bytes = (
        items_df.agg(F.sum(F.octet_length(F.concat("text", "answer")))).first()[0] or 0
    )
    n_chunks = total_bytes // settings.bytes_per_search + 1
    chunk_col = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_chunks))
    chunk_matches = (
        _search_benchmark_chunk(
            select_keyed_texts(docs),
            items_df.filter(chunk_col == chunk_id).toArrow(),
            settings,
        )
        for chunk_id in range(n_chunks)
    )
    return reduce(lambda acc, df: acc.union(df), chunk_matches)


def _search_benchmark_chunk(
    texts: DataFrame, table: pa.Table, settings: ContaminationSettings
) -> DataFrame:
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    table = table.filter(
        np.diff(terms(table["text"]).bounds) >= max(settings.min_terms, 1)
    )
    if not len(table):
        return texts.sparkSession.createDataFrame([], _MATCHES_SCHEMA)
    questions = terms(table["text"])
    answers = terms(table["answer"])
    vocabulary = np.union1d(questions.hashes, answers.hashes)
    encoded = [
        (lookup_term_ids(hashes, vocabulary), offsets)
        for hashes, offsets in (questions, answers)
    ]
    term_lists = [
        [part.tolist() for part in np.split(term_ids, offsets[1:-1])]
        for term_ids, offsets in encoded
    ]
    items = [
        (item_id, question, answer or question[-CLOSING_TERMS:])
        for item_id, question, answer in zip(table["item_id"].to_pylist(), *term_lists)
    ]
    item_passages = Passages.of(*encoded[0], len(vocabulary))

    encoded_df = store(
        texts.mapInArrow(
            partial(_encode_terms, vocabulary), f"{KEY_SCHEMA}, text binary"
        )
    )
    idf = compute_idf(encoded_df, len(vocabulary))
    projection = fit_projection(
        encoded_df, item_passages, idf, settings.rank, settings.svd_passes
    )
    return encoded_df.mapInArrow(
        _ContaminationSearch(items, item_passages, idf, projection, settings).run,
        _MATCHES_SCHEMA,
    )


def _encode_terms(
    vocabulary: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        hashes, offsets = terms(chunk["text"])
        encoded = to_binary_array(lookup_term_ids(hashes, vocabulary), offsets)
        yield chunk.select(KEY_COLUMNS).append_column("text", encoded)


def _match_window_width(question: list[int]) -> int:
    return 3 * len(question) // 2


def _align_to_segments(candidates: Iterator[tuple]) -> set[tuple[int, int, int]]:
    """Round each (row, item, start) candidate down to a segment boundary and deduplicate."""
    return {
        (int(row), int(item), int(start - start % SEGMENT_TERMS))
        for row, item, start in candidates
    }


def _find_nearest_passage(
    doc_vectors: np.ndarray, item_vectors: np.ndarray, region: slice
) -> tuple[float, int]:
    """Return the cosine and term offset of the passage in ``region`` nearest to an item passage."""
    first = min(region.start // SEGMENT_TERMS, len(doc_vectors) - 1)
    cosines = (
        doc_vectors[first : region.stop // SEGMENT_TERMS + 1] @ item_vectors.T
    ).max(axis=1)
    return (
        round(float(cosines.max()), 3),
        (first + int(cosines.argmax())) * SEGMENT_TERMS,
    )


@dataclass(frozen=True)
class _ContaminationSearch:
    """Searches encoded documents for benchmark items.

    ``items`` holds (id, question terms, answer terms) tuples and ``wanted`` holds their passages.
    ``projection`` maps passages into the latent space where they are compared.
    """

    items: list[tuple[int, list[int], list[int]]]
    wanted: Passages
    idf: np.ndarray
    projection: np.ndarray
    settings: ContaminationSettings

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the best match for each item found in each encoded document."""
        target_vectors = normalize_rows(self.wanted.times(self.projection))
        indexes = self._lookups()
        ngram_index = PhraseIndex(
            [question for _, question, _ in self.items], self.settings.min_run
        )
        for chunk in iter_chunks(batches):
            term_ids, offsets = from_binary_array(chunk["text"], np.int32)
            passages, best_matches = (
                Passages.of(term_ids, offsets, len(self.idf) - 1),
                {},
            )
            passage_vectors = normalize_rows(passages.times(self.projection))
            cosine_hits = _align_to_segments(
                self._by_cosine(passages, passage_vectors, target_vectors)
            )
            term_hits = _align_to_segments(self._by_terms(term_ids, offsets, *indexes))
            ngram_hits = _align_to_segments(ngram_index.find(term_ids, offsets))
            for row, item, start in cosine_hits | term_hits | ngram_hits:
                region = self._region(item, start)
                region_terms = term_ids[offsets[row] : offsets[row + 1]][
                    region
                ].tolist()
                if result := self._verify(
                    item, region_terms, (row, item, start) in ngram_hits
                ):
                    doc_vectors = passage_vectors[
                        slice(*np.searchsorted(passages.row, [row, row + 1]))
                    ]
                    item_vectors = target_vectors[
                        slice(*np.searchsorted(self.wanted.row, [item, item + 1]))
                    ]
                    cosine, position = _find_nearest_passage(
                        doc_vectors, item_vectors, region
                    )
                    match = *result, cosine, -position
                    best_matches[row, item] = max(
                        match, best_matches.get((row, item), match)
                    )
            if best_matches:
                records = [
                    (self.items[item][0], -position, cosine, lcs_share, has_answer)
                    for (_, item), (
                        lcs_share,
                        has_answer,
                        cosine,
                        position,
                    ) in best_matches.items()
                ]
                keys = chunk.select(KEY_COLUMNS).take([row for row, _ in best_matches])
                columns = map(pa.array, zip(*records), _MATCH_TYPES.values())
                yield pa.record_batch(
                    [*keys.columns, *columns], [*KEY_COLUMNS, *_MATCH_TYPES]
                )

    def _lookups(self) -> tuple[WeightIndex, PhraseIndex]:
        _, questions, answers = zip(*self.items)
        settings = self.settings
        widths = np.array(list(map(_match_window_width, questions)))
        # A short answer can occur anywhere, so look up its item by the lower share threshold instead.
        is_short = [len(answer) < CLOSING_TERMS for answer in answers]
        min_shares = np.where(
            is_short,
            min(settings.min_share, settings.min_share_with_answer),
            settings.min_share,
        )
        answer_index = PhraseIndex(
            [answer[:CLOSING_TERMS] for answer in answers], CLOSING_TERMS
        )
        return WeightIndex(questions, self.idf, min_shares, widths), answer_index

    def _by_terms(
        self,
        term_ids: np.ndarray,
        offsets: np.ndarray,
        weight_index: WeightIndex,
        answer_index: PhraseIndex,
    ) -> Iterator[tuple]:
        """Yield (row, item, start) candidates whose regions cover all exact index hits."""
        step = 2 * SEGMENT_TERMS
        for row, item, block_start in weight_index.find(term_ids, offsets):
            first_start = block_start + len(self.items[item][1]) // 4 + step
            for start in range(
                first_start, first_start + weight_index.widths[item], step
            ):
                yield row, item, start
        for row, item, position in answer_index.find(term_ids, offsets):
            yield row, item, position - len(self.items[item][1])
            yield row, item, position

    def _by_cosine(
        self,
        passages: Passages,
        passage_vectors: np.ndarray,
        target_vectors: np.ndarray,
    ) -> Iterator[tuple]:
        """Yield a (row, item, start) candidate for each passage pair that reaches ``min_cosine``."""
        batch_size = _COSINE_BATCH_SIZE // len(target_vectors) + 1
        for batch_start in range(0, len(passage_vectors), batch_size):
            cosines = (
                passage_vectors[batch_start : batch_start + batch_size]
                @ target_vectors.T
            ).ravel()
            hits = np.flatnonzero(cosines >= self.settings.min_cosine)
            passage_idx = batch_start + hits // len(target_vectors)
            target_idx = hits % len(target_vectors)
            starts = passages.start[passage_idx] - self.wanted.start[target_idx]
            yield from zip(
                passages.row[passage_idx], self.wanted.row[target_idx], starts
            )

    def _region(self, item: int, start: int) -> slice:
        """Return the slice of document terms to check for an item beginning near ``start``."""
        _, question, answer = self.items[item]
        padding = 2 * SEGMENT_TERMS + len(question) // 4
        return slice(
            max(start - padding, 0), start + len(question) + len(answer) + padding
        )

    def _verify(
        self, item: int, region_terms: list[int], has_ngram_hit: bool
    ) -> tuple[float, bool] | None:
        """Return (lcs_share, has_answer) if the item matches ``region_terms``, otherwise None."""
        _, question, answer = self.items[item]
        settings = self.settings
        question_terms = set(question)
        total_weight = self.idf[list(question_terms)].sum()

        def compute_idf_share(window: list[int]) -> float:
            return (
                self.idf[list(question_terms.intersection(window))].sum() / total_weight
            )

        if not has_ngram_hit and compute_idf_share(region_terms) < min(
            settings.min_share, settings.min_share_with_answer
        ):
            return None
        # Common words match by chance in a wide region, so score only its best sliding window.
        width = _match_window_width(question)
        window_starts = range(0, len(region_terms), len(question) // 8 + 1)
        windows = [region_terms[start : start + width] for start in window_starts]
        lcs_length, idf_share = max(
            (longest_common_subsequence(question, window), compute_idf_share(window))
            for window in windows
        )
        lcs_share = lcs_length / len(question)

        answer_starts = (
            start for start, term in enumerate(region_terms) if term == answer[0]
        )
        has_answer = any(
            region_terms[start : start + len(answer)] == answer
            for start in answer_starts
        )
        threshold = settings.min_share_with_answer if has_answer else settings.min_share
        return (
            (lcs_share, has_answer)
            if has_ngram_hit or min(lcs_share, idf_share) >= threshold
            else None
        )

"""Tests for encoding against the reference tokenizer, and for packing round trips and limits."""

import os
import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tallyshire.llm.packing import (
    PackingSettings,
    assemble_sequences,
    best_fit,
    pack_pieces,
)
from tallyshire.llm.tokens import (
    DEFAULT_TOKENIZER,
    CachingWordEncoder,
    tokenize_to_pieces,
)
from tests.llm.corpora import (
    make_docs_df,
    make_corpus_with_duplicates,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows

FRAGMENTS = (
    *(
        "the",
        "We",
        "'",
        "'s",
        "'ll",
        "s",
        "12",
        ".",
        ",",
        "!?",
        "é",
        "ß",
        "×",
        "日本",
        "\0",
        "\x1c",
    ),
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\x0b",
        "\x7f",
        "\x85",
        "\xa0",
        "\N{EM SPACE}",
        "<|endoftext|>",
    ),
)
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1
)


def read_tokenizer_definition(filename):
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def encoder(request):
    return CachingWordEncoder(read_tokenizer_definition(request.param), {})


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_word_level_encoding_matches_tokenizer(encoder, texts):
    ids, offsets = encoder.encode([text.encode() for text in texts])
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


def test_packing_round_trips_all_document_pieces(spark):
    rows = make_corpus_with_duplicates(seed=0)
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(DEFAULT_TOKENIZER))
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ends = range(len(ids), 0, -256)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (doc_id, piece, start, np.array(ids[start:end], "<u4").tobytes())
            )

    pieces_df = with_conflicting_columns(
        tokenize_to_pieces(make_docs_df(spark, rows), 256, end_id=2)
    )
    packed_df = pack_pieces(pieces_df, PackingSettings(256), pieces_per_shard=400)
    assert_rows(packed_df.select("doc_id", "piece", "start", "ids"), expected)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert max(map(len, sequences.values())) == 4 * 256
    assert sum(map(len, sequences.values())) > 0.97 * 4 * 256 * len(sequences)
    for row in packed_df.collect():
        assert sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)


@pytest.mark.parametrize("choice", ["residual_norm", "dot_product"])
def test_best_fit_picks_highest_scoring_sequence_within_all_capacities(choice):
    config = PackingSettings(100, 4, 4000, choice, weights=(1.0, 0.5, 0.25))
    lengths = np.array(
        sorted(random.Random(0).choices(range(1, 64), k=300), reverse=True)
    )
    capacity = np.array(config.capacities)
    residuals = {}

    def score_fit(residual, demand):
        terms = (
            residual * demand
            if choice == "dot_product"
            else -((residual - demand) ** 2)
        )
        return config.weights @ (terms / capacity**2)

    for length, sequence_id, offset in zip(lengths, *best_fit(lengths, config)):
        demand = np.array([length, 1, length**2])
        scores = {
            i: score_fit(residual, demand)
            for i, residual in residuals.items()
            if (residual >= demand).all()
        }
        if scores:
            assert scores[sequence_id] == pytest.approx(max(scores.values()))
        else:
            assert sequence_id not in residuals
        assert offset == 100 - residuals.get(sequence_id, capacity)[0]
        residuals[sequence_id] = residuals.get(sequence_id, capacity) - demand


def test_duplicate_pieces_are_distributed_evenly_across_shards(spark):
    pieces_df = spark.range(4000).selectExpr(
        "7L AS doc_id", "0 AS piece", "1L AS length"
    )
    packed_df = pack_pieces(pieces_df, PackingSettings(10_000), pieces_per_shard=1001)
    assert all(
        900 < size < 1100
        for _, size in packed_df.groupBy("sequence_id").count().collect()
    )


@pytest.mark.parametrize("length", [None, 0, 1025])
def test_invalid_piece_length_raises(spark, length):
    pieces_df = spark.createDataFrame(
        [(1, 0, length)], "doc_id bigint, piece int, length bigint"
    )
    with pytest.raises(PythonException, match="exceeds the capacities"):
        pack_pieces(pieces_df).collect()


def test_empty_input_returns_no_sequences(spark):
    assert_rows(
        assemble_sequences(
            pack_pieces(tokenize_to_pieces(make_docs_df(spark, []), 1024, 2))
        ),
        [],
    )

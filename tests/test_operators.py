"""Tests for the table-agnostic operators against brute-force reference implementations."""

from collections import Counter
from functools import reduce
from itertools import permutations

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyshire.operators.bounded import collect_bounded
from tallyshire.operators.browse import head_and_tail, paginate, search
from tallyshire.operators.encoding import fit_one_hot
from tallyshire.operators.grid import complete_grid
from tallyshire.operators.lookup import prepare_lookup
from tallyshire.operators.matching import nearest_within_one_edit
from tallyshire.operators.merge import outer_merge, salted, union_with_source
from tallyshire.operators.overlap import find_overlapping_pairs
from tallyshire.operators.ranking import with_position, with_descending_rank
from tallyshire.operators.series import interpolate, find_consecutive_runs
from tallyshire.operators.skew import join_many_to_many
from tallyshire.operators.validation import filter_invalid_rows, filter_valid_rows
from tallyshire.runtime import materialise
from tests.support.compare import assert_rows, collect_rows
from tests.support.spark import LARGE_DATA_SETTINGS, get_query_plan, settings

fast_hypothesis_settings = hypothesis_settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
keys = st.integers(0, 6)
values = st.none() | st.integers(0, 3)


@pytest.fixture(autouse=True, scope="module")
def many_partitions(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@fast_hypothesis_settings
@given(
    unique=st.lists(st.dictionaries(keys, values, min_size=2), min_size=2, max_size=2),
    repeating=st.lists(
        st.lists(st.tuples(keys, values), min_size=6), min_size=2, max_size=2
    ),
)
def test_outer_merge_matches_chained_full_outer_joins(spark, unique, repeating):
    tables = [list(rows.items()) for rows in unique] + repeating
    dfs = [
        spark.createDataFrame(rows, f"k int, v{i} int") for i, rows in enumerate(tables)
    ]
    merged_df = outer_merge(["k"], [*dfs[:2], *map(salted, dfs[2:])])
    assert_rows(
        merged_df, collect_rows(reduce(lambda a, b: a.join(b, "k", "full"), dfs))
    )


def test_outer_merge_distributes_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(7000, numPartitions=70).selectExpr(
        "1 AS k", "'same' AS v"
    )
    merged_df = outer_merge(
        ["k"], [spark.sql("SELECT 1 AS k, 2 AS u"), salted(duplicates_df)]
    )
    partition_sizes = Counter(collect_rows(merged_df.select(F.spark_partition_id())))
    assert partition_sizes.total() == 7000
    assert max(partition_sizes.values()) < 7000 / 3


def test_outer_merge_scales_hot_key_salting_with_shuffle_partitions(spark):
    duplicates_df = spark.range(1500, numPartitions=150).selectExpr(
        "1 AS k", "'same' AS v"
    )
    with settings(
        spark, {**LARGE_DATA_SETTINGS, "spark.sql.shuffle.partitions": "211"}
    ):
        merged_df = outer_merge(
            ["k"], [spark.sql("SELECT 1 AS k, 2 AS u"), salted(duplicates_df)]
        )
        partition_sizes = Counter(
            collect_rows(merged_df.select(F.spark_partition_id()))
        )
    assert partition_sizes.total() == 1500 and len(partition_sizes) > 90


def test_union_with_source_fills_missing_columns_with_null(spark):
    dfs = {
        "left": spark.sql("SELECT 1 AS a"),
        "right": spark.sql("SELECT 2 AS b, 3 AS a"),
    }
    union_df = union_with_source(dfs, "origin")
    assert collect_rows(union_df, "origin", "a", "b") == [
        ("left", 1, None),
        ("right", 3, 2),
    ]


def test_complete_grid_includes_key_values_from_rows_with_one_null_key(spark):
    rows = [("a", 1, 10), ("b", None, 20), (None, 2, 30)]
    grid_df = complete_grid(
        spark.createDataFrame(rows, "e string, p int, v int"), "e", "p"
    )
    assert_rows(grid_df, [("a", 1, 10), ("a", 2, None), ("b", 1, None), ("b", 2, None)])


def test_validation_filters_split_rows_and_treat_null_as_invalid(spark):
    df = spark.createDataFrame([(None,), (-1,), (3,), (4,)], "x int")
    checks = {"negative": F.col("x") >= 0, "odd": F.col("x") % 2 == 0}
    assert_rows(filter_valid_rows(df, checks), [(4,)])
    assert_rows(
        filter_invalid_rows(df, checks),
        [(None, "negative"), (-1, "negative"), (3, "odd")],
    )


def test_one_hot_sorts_categories_by_code_point_and_encodes_null_as_zeros(spark):
    df = spark.createDataFrame(
        [("b.x", None), ("B", None), (None, None)], "c string, d string"
    )
    encoder, empty_encoder = fit_one_hot(df, ["c", "d"])
    assert df.select(*encoder.indicators()).columns == ["c_B", "c_b.x"]
    assert_rows(
        df.select("c", encoder.flags(), empty_encoder.flags(), *encoder.indicators()),
        [("B", [1, 0], [], 1, 0), ("b.x", [0, 1], [], 0, 1), (None, [0, 0], [], 0, 0)],
    )


def test_collect_bounded_raises_when_limit_is_exceeded(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 2 rows"):
        collect_bounded(spark.range(3), 2, "rows")


@pytest.mark.parametrize(
    ("most_bytes", "strategy"), [(10**6, "Broadcast"), (100, "skew=true")]
)
def test_lookup_with_hot_key_uses_broadcast_or_skew_join(
    spark, monkeypatch, most_bytes, strategy
):
    monkeypatch.setattr("tallyshire.operators.lookup.BROADCAST_BYTES", most_bytes)
    skewed_df = spark.range(50_000).selectExpr("if(id % 10 < 9, 0, id) AS k", "id")
    counts_df = spark.range(1000).selectExpr("id % 500 AS k").groupBy("k").count()
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, small_partition_conf):
        joined_df = skewed_df.join(prepare_lookup(counts_df), "k", "left")
        assert len(joined_df.collect()) == 50_000
    assert [
        name for name in ("Broadcast", "skew=true") if name in get_query_plan(joined_df)
    ] == [strategy]


@fast_hypothesis_settings
@given(
    st.lists(st.tuples(st.integers(0, 2), st.none() | st.integers(-9, 9)), min_size=40)
)
def test_descending_rank_counts_greater_values_within_group(spark, rows):
    def expected_rank(group, value):
        return 1 + sum(g == group and v is not None and v > value for g, v in rows)

    ranked_df = with_descending_rank(
        spark.createDataFrame(rows, "g int, v int"), "v", ["g"]
    )
    assert_rows(
        ranked_df, [(g, v, None if v is None else expected_rank(g, v)) for g, v in rows]
    )


def test_with_position_numbers_rows_globally_across_multiple_partitions(spark):
    numbered_df = with_position(spark.range(2000), [F.desc("id")])
    assert_rows(numbered_df, [(value, 2000 - value) for value in range(2000)])
    assert len(set(collect_rows(numbered_df.select(F.spark_partition_id())))) > 2


@pytest.mark.parametrize("count", [0, 3, 6, 7])
def test_head_and_tail_returns_each_row_at_most_once(spark, count):
    df = spark.range(count).selectExpr("id div 2 AS pair")
    expected_indices = [i for i in range(count) if i < 3 or i >= count - 3]
    assert_rows(head_and_tail(df, 3), [(i + 1, i // 2) for i in expected_indices])


@pytest.mark.parametrize(
    ("text", "hits"),
    [
        ("OR 201", ["Orla"]),
        ("201  or", ["Orla"]),
        ("a2", []),
        ("7.5", []),
        ("%", ["100%"]),
        ("É", ["Élan"]),
        ("é", []),
        ("", ["100%", "Orla", "Élan"]),
    ],
)
def test_search_requires_every_term_to_match_a_string_or_integer_column(
    spark, text, hits
):
    rows = [("Orla", 2018, 7.5), ("Élan", 2019, 0.0), ("100%", 1990, 201.0)]
    df = spark.createDataFrame(rows, "name string, year int, rate double")
    assert [name for (name,) in collect_rows(search(df, text), "name")] == hits


def test_paginate_returns_tied_rows_exactly_once(spark):
    df = spark.range(7).selectExpr("id", "id % 2 AS odd")
    pages = [collect_rows(paginate(df, "odd", True, page, 3)) for page in (1, 2, 3, 4)]
    assert [len(page) for page in pages] == [3, 3, 1, 0]
    expected = [
        (i, 7, value, value % 2) for i, value in enumerate([1, 3, 5, 0, 2, 4, 6], 1)
    ]
    assert sum(pages, []) == expected


def test_interpolate_labels_each_row_with_its_fill_method(spark):
    observed = {2001: 10.0, 2005: 30.0}
    rows = [("a", year, observed.get(year)) for year in (2000, 2001, 2002, 2005, 2007)]
    df = spark.createDataFrame([*rows, ("b", 2001, None)], "k string, t int, v double")
    assert collect_rows(interpolate(df, ["k"], "t", "v")) == [
        ("a", 2000, 10.0, "carried"),
        ("a", 2001, 10.0, "observed"),
        ("a", 2002, 15.0, "interpolated"),
        ("a", 2005, 30.0, "observed"),
        ("a", 2007, 30.0, "carried"),
        ("b", 2001, None, "missing"),
    ]


def test_consecutive_runs_split_at_missing_period(spark):
    df = spark.createDataFrame(
        [(None, year) for year in (1, 2, 4)], "k string, year int"
    )
    assert_rows(find_consecutive_runs(df, ["k"], "year"), [(None, 1, 2), (None, 4, 4)])


def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a) + len(b)
    substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
    )


words = st.sets(st.text("a1:\N{GRINNING FACE}", max_size=4), min_size=15, max_size=30)


@fast_hypothesis_settings
@given(words, words)
def test_fuzzy_lookup_finds_nearest_match_within_one_edit(spark, queries, candidates):
    def find_nearest(word):
        distance, text = min((edit_distance(word, text), text) for text in candidates)
        return (text, distance) if distance <= 1 else (None, None)

    matches_df = nearest_within_one_edit(
        spark.createDataFrame([(word,) for word in queries], "word string"),
        F.col("word"),
        spark.createDataFrame(
            [(text, text) for text in candidates], "text string, suggestion string"
        ),
    )
    assert_rows(matches_df, [(word, *find_nearest(word)) for word in queries])


@fast_hypothesis_settings
@given(
    st.lists(
        st.lists(st.integers(0, 9), min_size=1, max_size=6), min_size=8, max_size=12
    )
)
def test_overlapping_pairs_match_set_intersections(spark, items_by_owner):
    memberships = [
        (owner, item) for owner, items in enumerate(items_by_owner) for item in items
    ]
    pairs = permutations(enumerate(map(set, items_by_owner)), 2)
    assert_rows(
        find_overlapping_pairs(
            spark.createDataFrame(memberships, "owner int, item int")
        ),
        [(a, b, len(x & y)) for (a, x), (b, y) in pairs if len(x & y) >= 2],
    )


def test_item_shared_by_all_owners_does_not_cause_join_explosion(spark):
    # A self-join on the common item would produce ten billion rows.
    memberships_df = spark.range(100_000).selectExpr(
        "id AS owner", "explode(array(-1, id div 2)) AS item"
    )
    assert collect_rows(
        find_overlapping_pairs(memberships_df).groupBy("shared").count()
    ) == [(2, 100_000)]


def test_owners_of_two_frequent_items_are_candidates_only_if_they_share_both(
    spark, monkeypatch
):
    materialised_dfs = []

    def materialise_spy(df):
        materialised_dfs.append(materialise(df))
        return materialised_dfs[-1]

    monkeypatch.setattr("tallyshire.operators.overlap.materialise", materialise_spy)
    # Assign two owners to each cell of a grid, with the cell's row and column as their items.
    items_expr = "explode(array(id div 2 % 40, 40 + id div 80)) AS item"
    pairs_df = find_overlapping_pairs(
        spark.range(3200).selectExpr("id AS owner", items_expr)
    )
    assert_rows(pairs_df, [(owner, owner ^ 1, 2) for owner in range(3200)])
    assert [df.count() for df in materialised_dfs if "partner" in df.columns] == [1600]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_many_to_many_join_matches_plain_join_and_distributes_hot_key(
    spark, monkeypatch, how
):
    monkeypatch.setattr("tallyshire.operators.skew.ROWS_PER_SALT", 2)
    left_df = spark.range(80).selectExpr(
        "nullif(if(id < 50, 0, id div 5), 15) AS k", "id AS a"
    )
    right_df = spark.range(60).selectExpr(
        "nullif(if(id < 40, 0, id - 47), 1) AS k", "id AS b"
    )
    joined_df = join_many_to_many(
        left_df, right_df, ["k"], keep_unmatched=how == "left"
    )
    assert_rows(joined_df, collect_rows(left_df.join(right_df, "k", how)))
    assert (
        max(Counter(collect_rows(joined_df.select(F.spark_partition_id()))).values())
        < 2000 / 4
    )

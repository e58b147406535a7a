import json
import math

from tallyshire.ml.forest import ForestSettings
from tallyshire.plans.geography.access import retail_access_hops, unserved_regions
from tallyshire.plans.geography.maps import (
    map_layer,
    map_layers_all_years,
    opportunity_map_layer,
)
from tallyshire.plans.geography.outlines import county_adjacency, geometry_scan
from tallyshire.sources.json_lines import read_shapes
from tallyshire.sources.output import Output
from tallyshire.sources.tables import read_table
from tests.support.compare import assert_rows
from tests.support.tables import (
    make_sheet_rows,
    make_shop_row,
    make_square_row,
    write_panel,
    write_tables,
)


def read_source_shapes(directory):
    lines = [
        line
        for part in directory.glob("part-*")
        for line in part.read_text().splitlines()
    ]
    return {record["code"]: record for record in map(json.loads, lines)}


def test_shapes_round_trip_through_json_with_ring_separators(spark, tmp_path):
    shapes = [
        (
            "a",
            "Peña\n",
            "co",
            [2.0, None, -0.1, math.nan, 9.0],
            [1.0, None, 3.0, 7.0, math.inf],
        ),
        ("b", "", "zx", [], []),
    ]
    shapes_df = read_table(
        spark, write_tables(tmp_path, county_shapes=shapes), "county_shapes"
    )
    Output(spark, tmp_path).publish_json("shapes", shapes_df)
    assert_rows(read_shapes(spark, tmp_path / "shapes"), shapes)
    assert_rows(
        geometry_scan(spark, tmp_path / "shapes"),
        [
            ("a", "Peña\n", "co", 2, -0.1, 2.0, 1.0, 3.0),
            ("b", "", "zx", 0, *[None] * 4),
        ],
    )


def test_adjacency_counts_shared_edge_but_not_ring_closing_vertex(spark, tmp_path):
    shapes = [
        make_square_row("a", "A", 0.0),
        make_square_row("b", "B", 1.0, 0.0, "zx"),
        make_square_row("c", "C", -1.0, -1.0),
    ]
    adjacency_df = county_adjacency(spark, write_tables(tmp_path, county_shapes=shapes))
    assert_rows(adjacency_df, [("a", "b", 2), ("b", "a", 2)])


def test_retail_county_splits_regions_and_out_of_state_county_blocks_access(
    spark, tmp_path
):
    adjacent_shapes = [
        make_square_row(code, code.upper(), float(x)) for x, code in enumerate("abcd")
    ]
    data_dir = write_tables(
        tmp_path,
        county_shapes=[
            *adjacent_shapes,
            make_square_row("e", "E", 4.0, state="zx"),
            make_square_row("f", "F", 5.0),
        ],
        licence_cells=make_sheet_rows("rec_2018.xlsx", [make_shop_row("1")]),
        zip_codes=[(1, "Town", "B")],
        population_by_age=[(name, None, 2018, 20, 0, 0, 100) for name in "CD"],
    )
    assert_rows(
        retail_access_hops(spark, data_dir).drop("name"),
        [("a", 1, "b"), ("b", 0, "b"), ("c", 1, "b"), ("d", 2, "b"), ("f", None, None)],
    )
    assert_rows(
        unserved_regions(spark, data_dir).drop("name"),
        [("a", "a", 1, 0), ("c", "c", 2, 48), ("d", "c", 2, 48), ("f", "f", 1, 0)],
    )


def test_map_layers_join_on_name_preserve_nulls_and_overwrite_on_rerun(spark, tmp_path):
    write_tables(
        tmp_path,
        county_shapes=[make_square_row(code, code.upper(), 0.0) for code in "abcd"],
    )
    consumers_in_thousands = {"C": 9, "A": 0, "B": 2, "Unmapped": 5000}
    rows = [
        {"county": county, "year": 2020, "expected_consumers_18_29": 1000 * count}
        for county, count in consumers_in_thousands.items()
    ]
    data_dir = write_panel(tmp_path, [*rows, {**rows[0], "unemprate": 4.5}])

    layer_df = map_layer(spark, data_dir, tmp_path, year=2020).drop("name", "x", "y")
    expected = [
        ("a", 0.0, 0.0, 0),
        ("b", 0.0, 2.0, 2),
        ("c", 4.5, 9.0, 5),
        ("d", None, None, None),
    ]
    assert_rows(layer_df, expected)
    records = read_source_shapes(tmp_path / "map_layer_2020")
    assert records["d"]["rate"] is None and records["d"]["x"] == [0, 1, 1, 0, 0]

    map_layers_all_years(spark, data_dir, tmp_path, years=[2019, 2020])
    map_layers_all_years(spark, data_dir, tmp_path, years=[2020])
    assert [partition.name for partition in tmp_path.glob("map_layers/year=*")] == [
        "year=2020"
    ]
    assert read_source_shapes(tmp_path / "map_layers" / "year=2020") == records


def test_opportunity_map_estimates_only_counties_without_revenue(spark, tmp_path):
    write_tables(
        tmp_path,
        county_shapes=[make_square_row(code, code.upper(), 0.0) for code in "abc"],
    )
    rows = [{"county": f"T{i}", "year": 2017, "rec_sales": 50} for i in range(40)]
    rows += [
        {"county": "A", "year": 2018, "rec_sales": 900},
        {"county": "B", "year": 2018},
    ]
    layer_df = opportunity_map_layer(
        spark, write_panel(tmp_path, rows), settings=ForestSettings(5)
    )
    assert_rows(
        layer_df.select("code", "revenue", "is_estimate", "colour_class"),
        [("a", 900.0, False, 5), ("b", 50.0, True, 0), ("c", None, None, None)],
    )

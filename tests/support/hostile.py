"""Generators for small synthetic tables dominated by edge-case values and duplicate keys."""

import math
import random

from tests.support.tables import SHEET_HEADER, utc

COUNTIES = ["Orla", "Borden", "Cañon", "Dory", "Orlo", "\U0001d538rk", "Ａrk", "", None]
MISSPELT_COUNTIES = [
    "orla",
    " Orla ",
    "Orla County",
    "Orl",
    "Canon",
    "Bordenn",
    "Drk",
    "Nowhere",
    "O",
]
AMOUNTS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.0,
    0.0,
    -10.9,
    10.9,
    0.99,
    7e3 + 0.5,
    9e9,
]
TIMESTAMPS = [
    None,
    *map(
        utc, ["1969-12-31 23:59:59.5", "2018-03-10 09:00", "2018-12-31 23:59:59.999999"]
    ),
    *map(utc, ["2019-01-01 00:00", "2019-01-01 05:00", "2019-06-10 23:30"]),
]
MEASURES = [
    *["Median Household Income - A"] * 4,
    *["Per Capita Personal Income - B - C"] * 4,
    *["Total Personal Income", "MEDIAN household income - D", "Farm Income"] * 2,
    None,
]
ZIPS = [
    "1",
    "2",
    "3",
    " 1\t",
    "02",
    "3.00",
    "1-99",
    "4",
    "5",
    "9",
    "0",
    "1.",
    "1e0",
    "",
    " \n",
]
ZIPS += ["n/a", "1\x85", "١", "1" * 16, "2\v", None]
OWNERS = ["Ash", " ASH ", "Birch", "\tBirch", "Élan", "élan", "", " ", None]
SHOP_LIST_FILES = [
    *(f"{kind}_{year}.pdf" for kind in ("med", "rec") for year in (2014, 2015)),
    *(f"{kind}_{year}.xlsx" for kind in ("med", "rec") for year in (2016, 2017, 2018)),
    *["retail_aug_2019.xlsx", "rec_2018.v2.xlsx", "rec_2014.old.pdf", "foo_2021.xlsx"],
    *[
        "med_2016.pdf",
        "med_18.xlsx",
        "med_20x8.xlsx",
        "med_2018.XLSX",
        "med_2017.csv",
        "019.xlsx",
    ],
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def generate_rows(count: int, *column_choices: list) -> list[tuple]:
        rows = [tuple(map(rng.choice, column_choices)) for _ in range(count)]
        return rows + rng.sample(rows, count // 8)

    county_names = COUNTIES * 2 + MISSPELT_COUNTIES
    years = [2016, 2017, 2018, 2019] * 4 + [None, 999, 10_000, 2014]
    months = [1, 2, 8] * 4 + [12, 0, 13, None]
    codes = [None, None, "NS", "ns", "WH", " WH", ""]
    area_names = [name and f"{name} County" for name in COUNTIES] * 2
    area_names += [
        " Orla County\xa0",
        "Orla county",
        "County",
        "CountyDory County\t",
        "Orl County",
    ]
    area_columns = (
        ["CO"] * 6 + ["ZX", None],
        ["County"] * 6 + ["State", "State", "county", None],
        area_names,
        [1] * 5 + [2, None],
    )
    counts = [None, 0, 1, 10, 25, 100, 3333, 90_000, -5]
    rates = [None, math.nan, math.inf, 0.0, 0.1, 3.3, 3.3, 4.5, 12.25]
    ages = [
        None,
        -65,
        -1,
        0,
        18,
        19,
        29,
        30,
        49,
        50,
        63,
        64,
        65,
        66,
        120,
        121,
        127,
        999,
    ]
    flags = [0, 0, 0, 0, 1, None]
    return {
        "monthly_sales": generate_rows(
            400, county_names, years, months, AMOUNTS, AMOUNTS, codes, codes, TIMESTAMPS
        ),
        "monthly_tax": generate_rows(
            400,
            county_names,
            years,
            months,
            AMOUNTS,
            AMOUNTS,
            codes,
            codes,
            [None],
            ["a, b"],
            TIMESTAMPS,
        ),
        "population_by_age": [
            *generate_rows(
                700, COUNTIES, [None, 1, 2], years[:17], ages, counts, counts, counts
            ),
            ("Undated", None, None, 30, 1, 1, 2),
            (None, None, 2031, 30, 1, 1, 2),
        ],
        "area_income": generate_rows(
            900, *area_columns, [1989, 1990, *years], MEASURES, counts, flags, counts
        ),
        "area_unemployment": generate_rows(
            1200,
            *area_columns,
            years,
            TIMESTAMPS,
            [1, 3, 3, 3, 2, None],
            [None],
            months,
            flags,
            flags,
            [None],
            *[counts] * 3,
            rates,
        ),
        "licence_cells": _generate_licence_cells(rng),
        "zip_codes": [
            *generate_rows(
                12, [1, 2, 3, None], ["Town", "Ville", "", None], COUNTIES[:3] + [None]
            ),
            (4, " BOROUGH ", "Dory"),
            (5, "Borough", None),
            (seed % 2, "Nil", "Orlo"),
        ],
        "county_shapes": _generate_county_shapes(rng),
    }


def _generate_licence_cells(rng: random.Random) -> list[tuple]:
    choice = rng.choice
    rows = []
    for directory in ("", "a/", "a/b.c/", "z z/"):
        for file_name in rng.sample(SHOP_LIST_FILES, len(SHOP_LIST_FILES) - 4):
            extra_column_positions = rng.sample(range(7), choice([0, 0, 1, 2]))
            column_order = rng.sample(range(6), 6) if "2014" in file_name else range(6)
            for table_index, row_index in [(0, i) for i in (0, 1, 2, 3, 4, 29, 287)] + [
                (1, 0),
                (1, 29),
            ]:
                is_header = (table_index, row_index) == (0, 1)
                values = [
                    choice(OWNERS),
                    None,
                    choice(["L1", "L2", "L3", "l1", "", None]),
                ]
                values += [
                    choice(["1 Rd", "1 Rd", None]),
                    choice(["town ", "Borough", ""]),
                    choice(ZIPS),
                ]
                values = [
                    (SHEET_HEADER if is_header else values)[i] for i in column_order
                ]
                for position in extra_column_positions:
                    values.insert(position, "License Type " if is_header else "Retail")
                if "2015" in file_name:
                    values = [
                        "\n".join(choice(ZIPS) or "" for _ in range(choice([1, 2, 3])))
                    ]
                if rng.random() < 0.95:
                    rows.append(
                        (
                            directory + file_name,
                            table_index,
                            row_index,
                            values[: choice([9] * 12 + [0, 3])],
                        )
                    )
    return rows


def _generate_county_shapes(rng: random.Random) -> list[tuple]:
    coordinates = [0.0, -0.0, 1.0, 2.0, 3.0, 4.0] * 3 + [None, math.nan, math.inf]
    shapes = []
    for code in range(40):
        vertex_count = rng.choice([0, 1, 5, 7, 9])
        lons = rng.choices(coordinates, k=vertex_count)
        lats = rng.choices(coordinates, k=vertex_count + rng.choice([0, 0, 0, 1]))
        name = rng.choice(COUNTIES[:-1] + MISSPELT_COUNTIES)
        shapes.append((f"c{code}", name, rng.choice(["co"] * 6 + ["CO"]), lons, lats))
    return shapes

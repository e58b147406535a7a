"""Small synthetic corpora and DataFrame helpers for tests."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.compare import collect_rows

SYLLABLES = ("ka", "lo", "mi", "ne", "ru", "sa", "té", "vo", "ñu", "zi", "ba", "do")
# Column names the operators use internally, which may collide with a caller's columns.
CONFLICTING_COLUMNS = (
    *(
        "text_hash",
        "serial",
        "starts",
        "ends",
        "label",
        "score",
        "node",
        "first",
        "shard",
    ),
    *(
        "findings",
        "matches",
        "row",
        "id",
        "hash",
        "found_id",
        "metadata",
        "dimension",
        "a.b c",
    ),
)


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    """Generate words of one to four syllables, so short words are frequent and long ones rare."""
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_words(rng, 1)[0]
    return words


def make_corpus_with_duplicates(seed: int) -> list[tuple]:
    """Build (doc_id, text) rows with exact and near duplicates, periodic texts and edge cases.

    About a third of the texts share a common passage.
    """
    rng = random.Random(seed)
    passage = generate_words(rng, 90)
    base_doc = generate_words(rng, 150)
    long_doc = generate_words(rng, 30_000)
    texts = [generate_words(rng, rng.randrange(120)) for _ in range(30)]
    texts += [
        generate_words(rng, rng.randrange(40)) + passage + generate_words(rng, 9)
        for _ in range(45)
    ]
    texts += [apply_random_edits(rng, base_doc, rng.randrange(5)) for _ in range(40)]
    texts += [
        long_doc + long_doc[100:190],
        long_doc[-70:],
        apply_random_edits(rng, long_doc, 300),
    ]
    texts += [["a"] * 300, ["a"] * 14, ["a", "b"] * 200, ["b", "a"] * 150]
    texts += [["x" * 3000], ["x" * 999]]
    rng.shuffle(texts)
    duplicate_text = " ".join(generate_words(rng, 90))
    null_id_text = " ".join(generate_words(rng, 90))
    return [
        *enumerate(map(" ".join, texts), start=-5),
        *[
            (500, None),
            (501, None),
            (502, ""),
            (503, " \t\n"),
            (504, "One"),
            (505, "oNE "),
        ],
        *[
            (506, "\x0b\r\n".join(passage)),
            (507, "É \0 \N{NO-BREAK SPACE}"),
            (508, "é \0"),
        ],
        *[
            (600, duplicate_text),
            (600, duplicate_text),
            (600, " ".join(base_doc)),
            (None, null_id_text),
            (700, null_id_text),
        ],
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("other") for name in CONFLICTING_COLUMNS})


def make_docs_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, text string")
    )


def make_labels_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id bigint, label int")


def collect_by_doc_id(df: DataFrame, column: str) -> dict:
    return dict(collect_rows(df, "doc_id", column))

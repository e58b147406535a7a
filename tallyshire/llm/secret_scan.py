"""Credential detection and redaction.

Three fixed formats are always reported. Any other value in a credential context is reported only
if it is hard to guess, which distinguishes ``pwd: 'k7#Vq!x2Lm'`` from ``pwd: changeme``. The scan
is a single map over the documents, with no shuffle.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallyshire.llm.corpus import sanitized_text
from tallyshire.llm.guess_cost import COMMON_WORDS, GuessModel

# Each entry is (kind, regex whose last group captures the secret, minimum secret length).
SECRET_FORMATS = (
    (
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 16),
    ("hex", r"([0-9a-f]{32,})", 32),
)
_CREDENTIAL_NAME_PATTERN = r"(?i:pass(?:word|wd|phrase|code)|pwd|secret|token|(?:api|access|secret|private)[_-]?key)"
_CREDENTIAL_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']*[^\s"',;.]))"""
# Contexts where credentials appear: config settings, prose, command lines, URLs and HTTP headers.
CREDENTIAL_CONTEXTS = (
    rf"""{_CREDENTIAL_NAME_PATTERN}["']?[ \t]*(?:=>|:=|[:=])[ \t]*{_CREDENTIAL_VALUE_PATTERN}""",
    rf"(?i:pass(?:word|phrase|code) (?:is|was):?) +{_CREDENTIAL_VALUE_PATTERN}",
    rf"--{_CREDENTIAL_NAME_PATTERN} +{_CREDENTIAL_VALUE_PATTERN}",
    r"://[^\s/:@]+:([^\s/@]+)@",
    r"(?i:authorization: *(?:bearer|basic)) +([A-Za-z0-9+/_.=~-]+)",
)
SECRET_KINDS = (*(kind for kind, _, _ in SECRET_FORMATS), "password")
MIN_LOG10_GUESSES = 8.0

_FORMAT_PATTERNS = [
    (kind, re.compile(pattern, re.ASCII), min_length)
    for kind, pattern, min_length in SECRET_FORMATS
]
_CONTEXT_PATTERNS = [re.compile(pattern, re.ASCII) for pattern in CREDENTIAL_CONTEXTS]
_ANY_PATTERN = "|".join(
    [*(pattern for _, pattern, _ in SECRET_FORMATS), *CREDENTIAL_CONTEXTS]
)
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "log10_guesses": pa.float64(),
            "patterns": pa.list_(pa.string()),
            "match_start": pa.int64(),
        }
    )
)


def scan_secrets(
    docs: DataFrame,
    min_log10_guesses: float = MIN_LOG10_GUESSES,
    ranked_words: Sequence[str] = COMMON_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings``, sorted by start, then by `SECRET_KINDS` order.

    A finding has a ``kind``, the value's ``start`` and exclusive ``end`` in code points, its
    ``log10_guesses`` and the ``patterns`` of its lowest-cost segmentation; it never contains the
    value itself. ``match_start`` is the start of the key name for ``assign`` findings and equals
    ``start`` otherwise. Each row is scanned independently and in full, regardless of its id. Null
    and empty texts have no findings.
    """
    return docs.select(
        "doc_id", _findings_column(min_log10_guesses, ranked_words).alias("findings")
    )


def redact_secrets(
    docs: DataFrame,
    mask: str = "<redacted>",
    min_log10_guesses: float = MIN_LOG10_GUESSES,
    ranked_words: Sequence[str] = COMMON_WORDS,
) -> DataFrame:
    """Replace each secret in ``docs`` with ``mask``, merging overlapping findings into one span.

    All rows and columns are preserved. Texts with no findings, including nulls, are unchanged.
    """
    text = F.col("text")

    def mask_finding(acc: Column, finding: Column) -> Column:
        gap = F.substring(text, acc["end"] + 1, finding["start"] - acc["end"])
        is_new_span = (finding["start"] > acc["end"]) | (acc["end"] == 0)
        head = F.when(is_new_span, F.concat(acc["head"], gap, F.lit(mask))).otherwise(
            acc["head"]
        )
        return F.struct(
            head.alias("head"), F.greatest(acc["end"], finding["end"]).alias("end")
        )

    redacted = F.aggregate(
        _findings_column(min_log10_guesses, ranked_words),
        F.struct(F.lit("").alias("head"), F.lit(0).cast("bigint").alias("end")),
        mask_finding,
        lambda acc: F.concat(acc["head"], F.substr(text, acc["end"] + 1)),
    )
    return docs.withColumn("text", redacted)


def _findings_column(min_log10_guesses: float, ranked_words: Sequence[str]) -> Column:
    model = GuessModel(ranked_words)

    @F.arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def secret_findings(texts: pa.Array) -> pa.Array:
        findings = [[] for _ in range(len(texts))]
        # Pre-filter with one combined regex so that few texts are converted to Python strings.
        for row in np.flatnonzero(pc.match_substring_regex(texts, _ANY_PATTERN)):
            findings[row] = list(
                _scan_text(texts[row].as_py(), model, min_log10_guesses)
            )
        return pa.array(findings, _FINDINGS_TYPE)

    return secret_findings(sanitized_text())


def _scan_text(
    text: str, model: GuessModel, min_log10_guesses: float
) -> Iterator[tuple]:
    format_matches = [
        (start, SECRET_KINDS.index(kind), end, match_start)
        for kind, pattern, min_length in _FORMAT_PATTERNS
        for start, end, match_start in _find_value_spans(pattern, text)
        if end - start >= min_length
    ]
    context_spans = {
        span[:2]
        for pattern in _CONTEXT_PATTERNS
        for span in _find_value_spans(pattern, text)
    }
    context_spans -= {(start, end) for start, _, end, _ in format_matches}
    password_candidates = [
        (start, SECRET_KINDS.index("password"), end, start)
        for start, end in context_spans
    ]
    for start, kind_idx, end, match_start in sorted(
        format_matches + password_candidates
    ):
        log10_guesses, segments = model.cheapest_split(text[start:end])
        if SECRET_KINDS[kind_idx] != "password" or log10_guesses >= min_log10_guesses:
            yield SECRET_KINDS[kind_idx], start, end, log10_guesses, [
                pattern for pattern, _ in segments
            ], match_start


def _find_value_spans(pattern: re.Pattern, text: str) -> Iterator[tuple[int, int, int]]:
    """Yield (value start, value end, match start) for each match of ``pattern``."""
    return (
        (*match.span(match.lastindex), match.start())
        for match in pattern.finditer(text)
    )

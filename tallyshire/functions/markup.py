"""Minimal HTML parsing with native Spark expressions, for well-formed, non-nested tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyshire.functions import ColumnOrName

# Named entities to decode; all others are left unchanged.
ENTITIES = {"amp": "&", "lt": "<", "gt": ">", "quot": '"', "apos": "'", "nbsp": "\xa0"}

# Matches the rest of a tag after its name. Quoted attribute values may contain ">".
_TAG_END = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+>"""
_NON_CONTENT_PATTERN = r"(?is)<!--.*?-->|<(script|style)[\s>].*?</\1\s*>"
_REPLACEMENT_CHARACTER = 0xFFFD


def strip_comments_and_scripts(html: ColumnOrName) -> Column:
    """Remove comments, scripts and styles, whose contents must not be parsed as tags."""
    return F.regexp_replace(html, _NON_CONTENT_PATTERN, "")


def extract_element_contents(html: ColumnOrName, *tags: str) -> Column:
    """Extract the inner HTML of elements matching ``tags`` (case-insensitive), in order."""
    tag_pattern = f"(?:{'|'.join(tags)})"
    pattern = rf"(?is)<{tag_pattern}(?=[\s>]){_TAG_END}(.*?)</{tag_pattern}\s*>"
    return F.regexp_extract_all(html, F.lit(pattern), 1)


def visible_text(html: Column) -> Column:
    """Strip tags, decode entities in a single pass and collapse whitespace."""
    text = F.regexp_replace(html, f"</?[A-Za-z]{_TAG_END}", "")
    tokens = F.regexp_extract_all(text, F.lit(r"&#?\w+;|&|[^&]+"), 0)
    decoded = F.when(
        html.contains("&"), F.array_join(F.transform(tokens, _decode_entity), "")
    )
    return F.trim(F.regexp_replace(decoded.otherwise(text), r"[\s\xA0]+", " "))


def _decode_entity(piece: Column) -> Column:
    entity_refs = F.lit([f"&{name};" for name in ENTITIES])
    named_char = F.try_element_at(
        F.map_from_arrays(entity_refs, F.lit(list(ENTITIES.values()))), piece
    )
    digits = F.regexp_extract(piece, r"([0-9A-Fa-f]+);", 1)
    return (
        F.when(piece.rlike(r"\A&#0*[0-9]{1,9};"), _code_point_to_char(digits))
        .when(
            piece.rlike(r"\A&#[xX]0*[0-9A-Fa-f]{1,8};"),
            _code_point_to_char(F.conv(digits, 16, 10)),
        )
        .otherwise(F.coalesce(named_char, piece))
    )


def _code_point_to_char(code_point: Column) -> Column:
    """Convert a Unicode code point to a character. Spark's ``chr`` only supports up to 255."""
    code = code_point.cast("bigint")
    is_valid = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    code = F.when(is_valid, code).otherwise(_REPLACEMENT_CHARACTER)
    return F.decode(
        F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(F.hex(code), 8, "0"))), "UTF-32"
    )

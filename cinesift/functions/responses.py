"""Expressions over raw lookup bodies: parsing, choosing the first match and giving it one shape."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinesift.functions.dates import parse_release_date
from cinesift.schemas import CORRUPT_FIELD, RESULT_LISTS


def _get(value: Column, path: str, kind: str) -> Column:
    """One field of a parsed value; null if it is missing or has another type."""
    return F.try_variant_get(value, path, kind)


def parse_body(body: Column | str = "body") -> Column:
    """The result lists of the body, as untyped values. A body that is not exactly one JSON object keeps
    its text in the corrupt-record field; the types of its fields do not matter."""
    body = F.col(body) if isinstance(body, str) else body
    # In brackets, text after the object or a second object makes a longer list or none.
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    record = _get(listed, "$[0]", "variant")
    whole = F.startswith(F.schema_of_variant(record), F.lit("OBJECT")) & _get(listed, "$[1]", "variant").isNull()
    lists = [_get(record, f"$.{name}", "array<variant>").alias(name) for name in RESULT_LISTS]
    return F.struct(*lists, F.when(~F.coalesce(whole, F.lit(False)), body).alias(CORRUPT_FIELD))


def is_success(status: Column | str = "status") -> Column:
    """True for a 2xx status, false for any other status or a failed transport (null)."""
    status = F.col(status) if isinstance(status, str) else status
    return F.coalesce(status.between(200, 299), F.lit(False))


def is_parsed(doc: Column | str, body: Column | str = "body") -> Column:
    """True when ``doc`` came from a complete JSON object."""
    doc = F.col(doc) if isinstance(doc, str) else doc
    body = F.col(body) if isinstance(body, str) else body
    return F.coalesce(
        body.isNotNull() & doc[CORRUPT_FIELD].isNull(), F.lit(False)
    )


def first_match_type(doc: Column | str) -> Column:
    """``movie`` when there is a movie result, else ``tv`` when there is a TV result, else null."""
    doc = F.col(doc) if isinstance(doc, str) else doc
    return (
        F.when(F.coalesce(F.array_size(doc["movie_results"]), F.lit(0)) > 0, F.lit("movie"))
        .when(F.coalesce(F.array_size(doc["tv_results"]), F.lit(0)) > 0, F.lit("tv"))
    )


def first_match(doc: Column | str) -> Column:
    """The first movie result, else the first TV result, else null. Empty arrays give null without
    raising."""
    doc = F.col(doc) if isinstance(doc, str) else doc
    kind = first_match_type(doc)
    return F.when(kind == "movie", F.get(doc["movie_results"], 0)).when(kind == "tv", F.get(doc["tv_results"], 0))


def harmonized(match: Column | str, kind: Column | str) -> dict[str, Column]:
    """Movie and TV results under one set of names: one id, one original title, one date text."""
    match = F.col(match) if isinstance(match, str) else match
    kind = F.col(kind) if isinstance(kind, str) else kind
    is_tv = kind == F.lit("tv")
    date_text = F.when(is_tv, _get(match, "$.first_air_date", "string")).otherwise(_get(match, "$.release_date", "string"))
    return {
        "tmdbid": _get(match, "$.id", "bigint"),
        "title": F.when(~is_tv, _get(match, "$.title", "string")),
        "name": F.when(is_tv, _get(match, "$.name", "string")),
        "original_title": F.when(is_tv, _get(match, "$.original_name", "string")).otherwise(_get(match, "$.original_title", "string")),
        "date_text": date_text,
        "date_release": parse_release_date(date_text),
        "popularity": _get(match, "$.popularity", "double"),
        "original_language": _get(match, "$.original_language", "string"),
        "overview": _get(match, "$.overview", "string"),
        "poster_path": _get(match, "$.poster_path", "string"),
    }

"""Decode, validate and normalise JSON match documents using only column expressions.

Each document stays a single row, with its innings and balls as nested arrays. One invalid ball can therefore
reject its document without a shuffle, and the same code works for batch and streaming input.
"""

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    char_length,
    coalesce,
    col,
    forall,
    get,
    get_json_object,
    lit,
    octet_length,
    size,
    struct,
    transform,
    try_validate_utf8,
    try_variant_get,
    when,
)

from scorebook import schemas
from scorebook.cricket import layouts
from scorebook.functions import json
from scorebook.functions.measures import innings_length
from scorebook.functions.nested import all_of, array_sum, let, coalesce_array, record
from scorebook.functions.text import file_stem, parse_date_prefix
from scorebook.operators.frames import with_fields_computed_once

_INFO_SCHEMA = """info STRUCT<
    match_id VARIANT, match_type VARIANT, venue VARIANT, city VARIANT, country VARIANT,
    dates VARIANT, teams ARRAY<VARIANT>,
    toss STRUCT<winner VARIANT, decision VARIANT>, outcome STRUCT<winner VARIANT, result VARIANT>>"""


def _extract_header_text_fields(info: Column) -> dict[str, Column]:
    """Map each text column of the match header to its raw VARIANT value."""
    return {
        **{
            name: info[name]
            for name in ("match_id", "match_type", "venue", "city", "country")
        },
        "team1": get(info["teams"], 0),
        "team2": get(info["teams"], 1),
        "toss_winner": info["toss"]["winner"],
        "toss_decision": info["toss"]["decision"],
        "winner": info["outcome"]["winner"],
        "result": info["outcome"]["result"],
    }


def _extract_date_text(info: Column) -> Column:
    """Return the first element of ``dates``, or its scalar value, if it is a string; otherwise null."""
    first_date = coalesce(
        try_variant_get(info["dates"], "$[0]", "variant"), info["dates"]
    )
    return when(json.is_text(first_date), json.as_text(first_date))


def _header(info: Column, path: Column) -> Column:
    """Build the match header struct. A missing or empty match id falls back to the file stem."""
    fields = {
        name: json.as_text(value)
        for name, value in _extract_header_text_fields(info).items()
    }
    fields["match_id"] = when(fields["match_id"] != "", fields["match_id"]).otherwise(
        file_stem(path)
    )
    fields["country"] = when(fields["country"] != "", fields["country"])
    fields["match_date"] = parse_date_prefix(_extract_date_text(info))
    fields["margin"] = lit(None).cast("string")
    return record(**{name: fields[name] for name in schemas.MATCH_HEADERS.names})


def _add_innings_totals(innings: Column, header: Column) -> Column:
    """Add the bowling team and totals to an innings. A total that overflows its column type is null."""
    balls = innings["balls"]
    batting_team = innings["batting_team"]
    team1, team2 = header["team1"], header["team2"]
    wickets = array_compact(balls["wicket"])

    def last_non_null(field: str) -> Column:
        return aggregate(balls, lit(0), lambda acc, ball: coalesce(ball[field], acc))

    return record(
        inning_number=innings["inning_number"],
        batting_team=batting_team,
        bowling_team=when(batting_team.eqNullSafe(team1), team2).otherwise(team1),
        runs=array_sum(balls, lambda ball: ball["runs_total"]).try_cast("int"),
        wickets=size(wickets),
        overs=innings_length(last_non_null("overs"), last_non_null("ball")),
        balls=balls,
        well_formed=innings["well_formed"]
        & forall(wickets, lambda wicket: wicket["well_formed"]),
    )


def _within_length_limits(values: Column, columns: Iterable[str]) -> Column:
    return all_of(
        values[name].isNull() | (char_length(values[name]) <= schemas.text_limit(name))
        for name in columns
    )


def _innings_within_length_limits(innings: Column) -> Column:
    def ball_within_limits(ball: Column) -> Column:
        fields_within_limits = _within_length_limits(
            ball, [*layouts.PLAYER_ROLES, "extras_type"]
        )
        return fields_within_limits & _within_length_limits(
            ball["wicket"], ["wicket_kind", "player_out"]
        )

    return _within_length_limits(innings, ["batting_team"]) & forall(
        innings["balls"], ball_within_limits
    )


def _first_validation_error() -> Column:
    """Return the ``reason`` and ``detail`` of the first failed validation rule, or null if all rules pass."""
    text, outline, header, innings = map(
        col, ("_text", "_outline", "_header", "_innings")
    )
    info = outline["info"]
    rules = {
        ("encoding", "the bytes are not UTF-8"): text.isNotNull(),
        ("json", "the text is not exactly one JSON object"): outline.isNotNull(),
        ("shape", "info, teams, toss, outcome or innings has the wrong type"): outline[
            "fits"
        ],
        ("shape", "info is null"): ~json.is_explicit_null(text, outline, "info"),
        ("shape", "teams is null"): ~json.is_explicit_null(
            get_json_object(text, "$.info"), info, "teams"
        ),
        ("shape", "a text in info has the wrong type"): all_of(
            map(json.is_text, _extract_header_text_fields(info).values())
        ),
        ("shape", "a value in an innings is null or has the wrong type"): forall(
            innings, lambda inning: inning["well_formed"]
        ),
        ("date", "the date is no real date"): _extract_date_text(info).isNull()
        | header["match_date"].isNotNull(),
        ("length", "a text in info is too long"): _within_length_limits(
            header, _extract_header_text_fields(info)
        ),
        ("length", "a text in an innings is too long"): forall(
            innings, _innings_within_length_limits
        ),
        ("range", "a number in an innings is too large for its column"): forall(
            innings,
            lambda inning: inning["runs"].isNotNull() & inning["overs"].isNotNull(),
        ),
    }
    return coalesce(
        *[
            when(
                ~is_valid.eqNullSafe(True),
                record(reason=lit(reason), detail=lit(detail)),
            )
            for (reason, detail), is_valid in rules.items()
        ]
    )


def _outline(text: Column) -> Column:
    """Extract a document's layout, ``info`` and, unless it is well-formed v2, its innings ``entries`` as JSON.

    Returns null if the text is not a single JSON object. The first pass is a fast path for v2 with well-formed
    containers, which covers most documents; only the rest need a second pass.
    """

    def from_first_pass(parsed: Column) -> Column:
        return record(
            layout=lit("v2"),
            n_entries=size(parsed["innings"]),
            info=parsed["info"],
            fits=lit(True),
            has_v2_types=layouts.has_v2_types(text, parsed["innings"]),
            entries=lit(None).cast("array<string>"),
            quoted_brace=lit(False),
        )

    def from_second_pass(result: Column) -> Column:
        parsed = result["parsed"]
        quoted_brace = result["quoted_brace"]

        def with_entries(entries: Column) -> Column:
            is_v2 = result["may_be_v2"] & json.has_keys(
                get(entries, 0), "team", "overs"
            )
            return record(
                layout=when(size(entries) == 0, "none")
                .when(is_v2, "v2")
                .otherwise("v1"),
                n_entries=size(entries),
                info=parsed["info"],
                fits=json.fits(parsed),
                has_v2_types=lit(False),
                entries=entries,
                quoted_brace=quoted_brace,
            )

        return let(
            coalesce_array(
                json.extract_object_elements(text, parsed, "innings", quoted_brace)
            ),
            with_entries,
        )

    def select_pass(first_pass: Column) -> Column:
        first_innings = get(first_pass["innings"], 0)
        second_pass = record(
            parsed=json.parse_object(text, f"{_INFO_SCHEMA}, innings ARRAY<STRING>"),
            quoted_brace=json.has_quoted_brace(text),
            may_be_v2=first_pass.isNull() | first_innings["team"].isNotNull(),
        )
        return when(
            first_innings["team"].isNotNull() & first_innings["overs"].isNotNull(),
            from_first_pass(first_pass),
        ).when(
            first_pass.isNotNull() | json.is_single_object(text),
            let(second_pass, from_second_pass),
        )

    return let(
        json.parse_object_strict(text, f"{_INFO_SCHEMA}, {layouts.V2_TYPES_SCHEMA}"),
        select_pass,
    )


@cache
def _build_outline_steps() -> dict[str, Column]:
    text = layouts.truncate_oversized_counts(
        try_validate_utf8(col("content").cast("string"))
    )
    return {"_text": text, "_outline": _outline(col("_text"))}


@cache
def _build_parse_steps() -> dict[str, Column]:
    """Build the columns added after the outline, in dependency order. Cached because the expressions are large."""
    text, outline, header, innings, error = map(
        col, ("_text", "_outline", "_header", "_innings", "_fault")
    )
    v2_innings = layouts.parse_v2_innings(text, outline["has_v2_types"])
    v1_innings = layouts.parse_v1_innings(outline["entries"], outline["quoted_brace"])
    parsed_innings = when(outline["layout"] == "v2", v2_innings).otherwise(v1_innings)
    is_valid = error.isNull()
    return {
        "_header": _header(outline["info"], col("path")),
        "_innings": transform(
            parsed_innings, lambda inning: _add_innings_totals(inning, header)
        ),
        "_fault": _first_validation_error(),
        "_result": record(
            layout=coalesce(outline["layout"], lit("unreadable")),
            n_bytes=octet_length("content").cast("long"),
            reason=error["reason"],
            detail=error["detail"],
            content=when(~is_valid, col("content")),
            header=when(is_valid, header),
            innings=when(
                is_valid,
                transform(
                    innings, lambda inning: inning.dropFields("balls", "well_formed")
                ),
            ),
            balls=when(is_valid, innings["balls"]),
            innings_rows=when(is_valid, size(innings).cast("long")),
            delivery_rows=when(
                is_valid, array_sum(innings, lambda inning: size(inning["balls"]))
            ),
        ),
    }


def _apply_steps(documents: DataFrame, steps: dict[str, Column]) -> DataFrame:
    for name, column in steps.items():
        documents = documents.withColumn(name, column)
    return documents


def _with_outline(documents: DataFrame) -> DataFrame:
    json.allow_duplicate_keys(documents.sparkSession)
    return _apply_steps(documents, _build_outline_steps())


def detect_layouts(documents: DataFrame) -> DataFrame:
    """Replace ``content`` with its ``layout`` (v1, v2, none or unreadable) and ``innings_entries`` count.

    Only the first innings determines the layout: it is v2 if it has both a ``team`` and an ``overs`` key.
    """
    return _with_outline(documents).select(
        *documents.drop("content").columns,
        coalesce("_outline.layout", lit("unreadable")).alias("layout"),
        col("_outline.n_entries").alias("innings_entries"),
    )


def parse_documents(documents: DataFrame, layout: str | None = None) -> DataFrame:
    """Parse the bytes in ``content``, deriving a missing match id from ``path``. Other columns pass through.

    Every row gets ``layout`` and ``n_bytes``. Valid documents get ``header``, ``innings``, ``balls`` (one array
    per innings) and the counts ``innings_rows`` and ``delivery_rows``. Rejected documents get a ``reason``
    (encoding, json, shape, date, length or range) and a ``detail``, and are the only ones to retain ``content``.
    If ``layout`` is given, documents with any other layout are filtered out before their innings are parsed.
    """
    passthrough_columns = documents.drop("content").columns
    outlined = _with_outline(documents)
    if layout:
        outlined = with_fields_computed_once(
            outlined, struct("_text", "_outline"), documents.columns
        )
        outlined = outlined.filter(col("_outline.layout") == layout)
    return with_fields_computed_once(
        _apply_steps(outlined, _build_parse_steps()), "_result", passthrough_columns
    )

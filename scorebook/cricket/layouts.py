"""Parse the two layouts of a document's ``innings`` into a common array of innings and balls::

    v2: [{"team": ..., "overs": [{"over": 0, "deliveries": [EVENT, ...]}, ...]}, ...]
    v1: [{"<label>": {"team": ..., "deliveries": [{"<over>.<ball>": EVENT}, ...]}}, ...]

Events are parsed twice: once into VARIANT scalars to validate their JSON types, and once into the target
column types. This is cheaper than casting every VARIANT.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    concat,
    exists,
    flatten,
    forall,
    get,
    greatest,
    is_variant_null,
    least,
    lit,
    map_contains_key,
    map_keys,
    regexp_replace,
    split,
    transform,
    when,
    zip_with,
)

from scorebook.functions import json
from scorebook.functions.nested import all_of, let, coalesce_array, record
from scorebook.functions.text import INTEGER_PATTERN

PLAYER_ROLES = ("batter", "bowler", "non_striker")
_RUN_FIELDS = ("batter", "extras", "total")

_EVENT_VALUES_SCHEMA = """STRUCT<
    batter STRING, bowler STRING, non_striker STRING, runs STRUCT<batter BIGINT, extras BIGINT, total BIGINT>,
    extras MAP<STRING, STRING>, wickets VARIANT, wicket VARIANT>"""
_EVENT_TYPES_SCHEMA = """STRUCT<
    batter VARIANT, bowler VARIANT, non_striker VARIANT,
    runs STRUCT<batter VARIANT, extras VARIANT, total VARIANT>>"""
_WICKETS_SCHEMA = "ARRAY<STRUCT<kind VARIANT, player_out VARIANT>>"

_V2_SCHEMA_TEMPLATE = "innings ARRAY<STRUCT<team VARIANT, overs ARRAY<STRUCT<over BIGINT, deliveries ARRAY<{event}>>>>>"
V2_TYPES_SCHEMA = _V2_SCHEMA_TEMPLATE.format(event=_EVENT_TYPES_SCHEMA)
_V2_VALUES_SCHEMA = _V2_SCHEMA_TEMPLATE.format(event=_EVENT_VALUES_SCHEMA)
_V1_BODY_SCHEMA = "team VARIANT, deliveries ARRAY<STRING>"
_OVERSIZED_COUNT_PATTERN = (
    r'("(?:over|batter|extras|total)"\s*:\s*-?[1-9][0-9]{17})[0-9]+'
)
# Pre-filter for the pattern above. It is much cheaper, since nearly every position fails on the first character.
_LONG_NUMBER_PATTERN = "[1-9][0-9]{18}"


def truncate_oversized_counts(text: Column) -> Column:
    """Truncate oversized run and over numbers to 18 digits, so they parse as BIGINT but remain out of range."""
    return when(
        text.rlike(_LONG_NUMBER_PATTERN),
        regexp_replace(text, _OVERSIZED_COUNT_PATTERN, "$1"),
    ).otherwise(text)


def _has_valid_event_types(event: Column) -> Column:
    """Check that an event is an object whose player fields are strings and whose runs are not explicit nulls."""
    return (
        event.isNotNull()
        & all_of(json.is_text(event[role]) for role in PLAYER_ROLES)
        & all_of(~is_variant_null(event["runs"][field]) for field in _RUN_FIELDS)
    )


def _first_wicket(event: Column) -> Column:
    """Return the first element of ``wickets``, falling back to ``wicket`` if empty. Non-array values are ignored."""

    def parse_first(wickets: Column) -> Column:
        kind = wickets[0]["kind"]
        player_out = wickets[0]["player_out"]
        wicket = record(
            wicket_kind=json.as_text(kind),
            player_out=json.as_text(player_out),
            well_formed=wickets[0].isNotNull()
            & json.is_text(kind)
            & json.is_text(player_out),
        )
        return when(array_size(wickets) > 0, wicket)

    raw_wickets = when(json.is_empty(event["wickets"]), event["wicket"]).otherwise(
        event["wickets"]
    )
    has_wicket_field = event["wickets"].isNotNull() | event["wicket"].isNotNull()
    return when(
        has_wicket_field, let(raw_wickets.try_cast(_WICKETS_SCHEMA), parse_first)
    )


def _parse_ball(event: Column, over: Column, ball: Column, ball_key: Column) -> Column:
    """Convert an event to a ball struct. Missing runs default to 0, and an explicit total overrides the sum.

    ``runs_total`` is null if any of the ball's numeric values overflows its column type.
    """
    batter_runs, extras = (
        coalesce(event["runs"][field], lit(0)) for field in ("batter", "extras")
    )
    numbers = (over, ball, batter_runs, extras)
    in_range = (least(*numbers) >= -(2**31)) & (greatest(*numbers) < 2**31)
    return record(
        overs=over.try_cast("int"),
        ball=ball.try_cast("int"),
        ball_key=ball_key,
        **{role: event[role] for role in PLAYER_ROLES},
        runs_batter=batter_runs.try_cast("int"),
        runs_extras=extras.try_cast("int"),
        runs_total=when(
            in_range,
            coalesce(event["runs"]["total"], batter_runs + extras).try_cast("int"),
        ),
        extras_type=get(map_keys(event["extras"]), 0),
        wicket=_first_wicket(event),
    )


def _innings(index: Column, team: Column, balls: Column, well_formed: Column) -> Column:
    return record(
        inning_number=index + 1,
        batting_team=json.as_text(team),
        balls=balls,
        well_formed=json.is_text(team) & well_formed,
    )


def has_v2_types(text: Column, innings: Column) -> Column:
    """Check that innings parsed with ``V2_TYPES_SCHEMA`` have no type mismatches or explicitly null containers."""

    def is_valid_over(over: Column) -> Column:
        return over.isNotNull() & forall(
            coalesce_array(over["deliveries"]), _has_valid_event_types
        )

    def flatten_overs(parsed: Column) -> Column:
        return flatten(array_compact(parsed["overs"]))

    def has_explicit_null(key: str, structs: Column, maps: Column) -> Column:
        # Only a map distinguishes an explicit null from a missing key. It is parsed only if a struct field is null.
        return exists(structs, lambda x: x[key].isNull()) & exists(
            maps, lambda x: map_contains_key(x, key) & x[key].isNull()
        )

    innings_maps = json.parse_object(text, "innings ARRAY<MAP<STRING, STRING>>")[
        "innings"
    ]
    over_maps = json.parse_object(
        text, "innings ARRAY<STRUCT<overs ARRAY<MAP<STRING, STRING>>>>"
    )["innings"]
    return (
        forall(
            innings,
            lambda inning: inning.isNotNull()
            & forall(coalesce_array(inning["overs"]), is_valid_over),
        )
        & ~has_explicit_null("overs", innings, innings_maps)
        & ~has_explicit_null(
            "deliveries", flatten_overs(innings), flatten_overs(over_maps)
        )
    )


def parse_v2_innings(text: Column, has_valid_types: Column) -> Column:
    """Parse the innings of a v2 document. Balls are numbered by position in the over, so numbers can exceed 6."""

    def parse_over(over: Column) -> Column:
        null_key = lit(None).cast("string")
        return transform(
            coalesce_array(over["deliveries"]),
            lambda event, index: _parse_ball(event, over["over"], index + 1, null_key),
        )

    def build_innings_array(parsed: Column) -> Column:
        def parse_innings(inning: Column, index: Column) -> Column:
            balls = flatten(transform(coalesce_array(inning["overs"]), parse_over))
            return _innings(index, inning["team"], balls, has_valid_types)

        return when(json.fits(parsed), transform(parsed["innings"], parse_innings))

    return let(json.parse_object(text, _V2_VALUES_SCHEMA), build_innings_array)


def split_ball_key(key: Column) -> Column:
    """Split a v1 key into ``[over, ball]``: "0.10" gives [0, 10], "7" gives [7, 0] and a malformed key gives null."""
    parts = F.slice(split(concat(key, lit(".0")), r"\."), 1, 2)
    numbers = transform(
        parts, lambda part: coalesce(part.try_cast("long"), lit(2**63 - 1))
    )
    return when(key.rlike(rf"\A{INTEGER_PATTERN}(?:\.{INTEGER_PATTERN})?\z"), numbers)


def parse_v1_innings(entries: Column, quoted_brace: Column) -> Column:
    """Parse the innings of a v1 document from its entries' JSON strings.

    Only the first key of each innings or delivery entry is used, and empty or non-object entries are
    skipped. A skipped innings leaves a gap in the innings numbering.
    """

    def parse_delivery(member: Column, event: Column) -> Column:
        return let(
            split_ball_key(member["key"]),
            lambda parts: _parse_ball(event, parts[0], parts[1], member["key"]),
        )

    def parse_body(body: Column) -> Column:
        def extract_fields(parsed: Column) -> Column:
            deliveries = coalesce_array(
                json.extract_object_elements(body, parsed, "deliveries", quoted_brace)
            )
            return record(
                team=parsed["team"],
                members=array_compact(
                    json.extract_first_members(deliveries, quoted_brace)
                ),
                fits=json.fits(parsed)
                & ~json.is_explicit_null(body, parsed, "deliveries"),
            )

        return let(json.parse_object(body, _V1_BODY_SCHEMA), extract_fields)

    def parse_innings(body: Column, index: Column) -> Column:
        events = body["members"]["value"]
        has_valid_types = forall(
            json.parse_elements(events, _EVENT_TYPES_SCHEMA)["items"],
            _has_valid_event_types,
        )

        def build_innings(parsed: Column) -> Column:
            balls = when(
                json.fits(parsed),
                zip_with(body["members"], parsed["items"], parse_delivery),
            )
            return _innings(
                index,
                body["team"],
                balls,
                body["fits"] & json.fits(parsed) & has_valid_types,
            )

        return when(
            body.isNotNull(),
            let(json.parse_elements(events, _EVENT_VALUES_SCHEMA), build_innings),
        )

    first_members = json.extract_first_members(entries, quoted_brace)
    bodies = transform(
        first_members,
        lambda member: when(member.isNotNull(), parse_body(member["value"])),
    )
    return array_compact(transform(bodies, parse_innings))

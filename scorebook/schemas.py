"""Schemas, keys and string length limits for the match feeds, the cricket warehouse and the insurance feeds."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


MATCH_ARCHIVES = _build_schema(
    archive_id=_LONG,
    match_format=_TEXT,
    archive_name=_TEXT,
    fetched_at=TimestampNTZType(),
    content=BinaryType(),
)
MATCH_FILES = _build_schema(
    file_id=_LONG,
    match_format=_TEXT,
    path=_TEXT,
    published_at=TimestampNTZType(),
    content=BinaryType(),
)

TEAMS = _build_schema(team_name=_TEXT)
MATCH_HEADERS = _build_schema(
    match_id=_TEXT,
    match_type=_TEXT,
    match_date=DateType(),
    venue=_TEXT,
    city=_TEXT,
    country=_TEXT,
    team1=_TEXT,
    team2=_TEXT,
    toss_winner=_TEXT,
    toss_decision=_TEXT,
    winner=_TEXT,
    result=_TEXT,
    margin=_TEXT,
)
INNINGS = _build_schema(
    id=_LONG,
    match_id=_TEXT,
    inning_number=_INT,
    batting_team=_TEXT,
    bowling_team=_TEXT,
    runs=_INT,
    wickets=_INT,
    overs=DecimalType(5, 2),
)
DELIVERIES = _build_schema(
    id=_LONG,
    match_id=_TEXT,
    inning_number=_INT,
    overs=_INT,
    ball=_INT,
    batting_team=_TEXT,
    bowling_team=_TEXT,
    batter=_TEXT,
    bowler=_TEXT,
    non_striker=_TEXT,
    runs_batter=_INT,
    runs_extras=_INT,
    runs_total=_INT,
    extras_type=_TEXT,
    wicket_kind=_TEXT,
    player_out=_TEXT,
)
TEAM_SHEETS = _build_schema(
    sheet_id=_LONG,
    match_id=_TEXT,
    match_date=DateType(),
    team=_TEXT,
    players=ArrayType(_TEXT),
)

POLICIES = _build_schema(
    id=_LONG,
    age=_LONG,
    annual_income=_DOUBLE,
    dependants=_LONG,
    health_score=_DOUBLE,
    prior_claims=_LONG,
    credit_score=_DOUBLE,
    admin_fee=_DOUBLE,
    cover_level=_TEXT,
    area=_TEXT,
    occupation=_TEXT,
    smoker=_TEXT,
    channel=_TEXT,
    policy_start_date=_TEXT,
    premium_amount=_DOUBLE,
)
QUOTE_REQUESTS = _build_schema(
    request_id=_LONG,
    requested_at=TimestampNTZType(),
    **dict.fromkeys([*POLICIES.names[1:-1], "remark"], _TEXT),
)

# The first column of each warehouse table is its primary key.
WAREHOUSE = {
    "teams": TEAMS,
    "match_headers": MATCH_HEADERS,
    "innings": INNINGS,
    "deliveries": DELIVERIES,
}
FEEDS = {"match_archives": MATCH_ARCHIVES, "match_files": MATCH_FILES}

HEADER_TEAM_COLUMNS = ("team1", "team2", "toss_winner", "winner")

# Table -> foreign key column -> table whose primary key it references.
FOREIGN_KEYS = {
    "teams": {},
    "match_headers": dict.fromkeys(HEADER_TEAM_COLUMNS, "teams"),
    "innings": {
        "match_id": "match_headers",
        "batting_team": "teams",
        "bowling_team": "teams",
    },
    "deliveries": {"match_id": "match_headers"},
}

# Maximum string length of warehouse columns, in code points.
_DEFAULT_TEXT_LIMIT = 255
_TEXT_LIMITS = {
    "match_type": 50,
    "country": 100,
    "toss_decision": 50,
    "result": 50,
    "margin": 50,
    "extras_type": 50,
    "wicket_kind": 50,
}


def text_limit(column: str) -> int:
    """Return the maximum length of a warehouse column, in code points."""
    return _TEXT_LIMITS.get(column, _DEFAULT_TEXT_LIMIT)


def text_columns(schema: StructType) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return [field.name for field in schema if isinstance(field.dataType, StringType)]


def primary_key(table: str) -> str:
    """Return the primary key column of a warehouse table."""
    return WAREHOUSE[table].names[0]

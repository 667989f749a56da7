"""Landed API responses: one HTTP response per row, body a JSON array.

Responses are decoded with declared schemas, never inferred: each array
element becomes one record row (with its 1-based ordinal), and each field maps
by name to a typed column. A missing field, or a value that does not fit the
column type, gives NULL in that column only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

from gridwalk.functions.times import parse_instant
from gridwalk.operators.rows import first_by_order

RESPONSE_COLUMNS = ["response_id", "endpoint", "request_query", "fetched_at"]

# Writer options for responses. A task reads thousands of rows of a row group at
# once; with bodies of up to megabytes they outgrow its memory. So a row group has
# few rows, and ends sooner if it reaches 4 MB compressed, which is looked up after
# every row.
RESPONSE_LAYOUT = {"parquet.block.row.count.limit": "64", "parquet.block.size": str(4 << 20),
                   "parquet.page.size.row.check.min": "1", "parquet.page.size.row.check.max": "1"}


def _schema(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, I, L, D = StringType(), IntegerType(), LongType(), DoubleType()

# Record layouts per endpoint, with the stored column types. Instants are
# declared as text here and parsed with their offsets by ``typed_records``.
RECORD_SCHEMAS = {
    "meetings": _schema(("meeting_key", L), ("meeting_name", S), ("meeting_official_name", S),
                        ("location", S), ("country_key", I), ("country_code", S),
                        ("country_name", S), ("circuit_key", I), ("circuit_short_name", S),
                        ("date_start", S), ("gmt_offset", S), ("year", I)),
    "sessions": _schema(("session_key", L), ("location", S), ("country_key", I),
                        ("country_code", S), ("country_name", S), ("circuit_key", I),
                        ("circuit_short_name", S), ("session_type", S), ("session_name", S),
                        ("date_start", S), ("date_end", S), ("gmt_offset", S),
                        ("meeting_key", L), ("year", I)),
    "drivers": _schema(("driver_number", I), ("session_key", L), ("broadcast_name", S),
                       ("full_name", S), ("name_acronym", S), ("team_name", S),
                       ("team_colour", S), ("first_name", S), ("last_name", S),
                       ("headshot_url", S), ("country_code", S), ("meeting_key", L)),
    "laps": _schema(("driver_number", I), ("session_key", L), ("meeting_key", L),
                    ("i1_speed", I), ("i2_speed", I), ("st_speed", I), ("date_start", S),
                    ("lap_duration", D), ("is_pit_out_lap", S), ("duration_sector_1", D),
                    ("duration_sector_2", D), ("duration_sector_3", D),
                    ("segments_sector_1", ArrayType(S)), ("segments_sector_2", ArrayType(S)),
                    ("segments_sector_3", ArrayType(S)), ("lap_number", I)),
    "stints": _schema(("driver_number", I), ("session_key", L), ("meeting_key", L),
                      ("stint_number", I), ("lap_start", I), ("lap_end", I), ("compound", S),
                      ("tyre_age_at_start", I)),
    "pit": _schema(("driver_number", I), ("session_key", L), ("meeting_key", L), ("date", S),
                   ("pit_duration", D), ("lap_number", I)),
    "position": _schema(("driver_number", I), ("session_key", L), ("meeting_key", L),
                        ("date", S), ("position", I)),
    "race_control": _schema(("meeting_key", L), ("session_key", L), ("driver_number", I),
                            ("date", S), ("lap_number", I), ("category", S), ("flag", S),
                            ("scope", S), ("sector", I), ("message", S)),
    "weather": _schema(("session_key", L), ("meeting_key", L), ("date", S),
                       ("air_temperature", D), ("humidity", D), ("pressure", D),
                       ("rainfall", D), ("track_temperature", D), ("wind_direction", I),
                       ("wind_speed", D)),
    "intervals": _schema(("driver_number", I), ("session_key", L), ("meeting_key", L),
                         ("date", S), ("gap_to_leader", S), ("interval", S)),
    "car_data": _schema(("driver_number", I), ("session_key", L), ("meeting_key", L), ("rpm", I),
                        ("speed", I), ("n_gear", I), ("throttle", I), ("brake", I), ("drs", I),
                        ("date", S)),
    "location": _schema(("driver_number", I), ("session_key", L), ("meeting_key", L), ("date", S),
                        ("x", I), ("y", I), ("z", I)),
    "team_radio": _schema(("driver_number", I), ("session_key", L), ("meeting_key", L), ("date", S),
                          ("recording_url", S)),
}

# Columns holding instants, parsed with their offsets after decoding.
INSTANT_COLUMNS = {"pit": ["date"], "position": ["date"], "race_control": ["date"],
                   "weather": ["date"], "intervals": ["date"], "car_data": ["date"],
                   "location": ["date"], "team_radio": ["date"]}


def body_elements(body: Column | str) -> Column:
    """The body's array elements as JSON text; NULL unless it is a JSON array."""
    col = F.col(body) if isinstance(body, str) else body
    return F.from_json(col, "array<string>")


def successful(api: DataFrame) -> DataFrame:
    """Responses with status 200 whose body parses as a JSON array (checked
    without building the array)."""
    return api.where((F.col("http_status") == 200) & F.json_array_length("body").isNotNull()
                     & is_whole_json("body"))


def is_whole_json(col: Column | str) -> Column:
    """Whether a text is one JSON value and nothing more. The JSON functions stop
    after the first value; as the first of two array elements, a value with text
    after it breaks the array or changes its length."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), col, F.lit(",0]"))) == 2, F.lit(False))


def latest_responses(api: DataFrame) -> DataFrame:
    """response_id of the latest successful response per (endpoint,
    request_query): greatest fetched_at, then greatest response_id."""
    heads = successful(api).select("endpoint", "request_query", "fetched_at", "response_id")
    order = [-F.unix_micros("fetched_at"), -F.col("response_id")]
    return first_by_order(heads, ["endpoint", "request_query"], order,
                          columns=["response_id"]).select("response_id")


def records(responses: DataFrame, endpoint: str | None = None,
            keep: list[str] | tuple = ()) -> DataFrame:
    """One row per array element: the response columns, any ``keep`` columns,
    ``ordinal`` (1-based) and ``record`` (the element's JSON text)."""
    r = responses if endpoint is None else responses.where(F.col("endpoint") == endpoint)
    base = [*RESPONSE_COLUMNS, *keep]
    exploded = r.select(*base, F.posexplode(body_elements("body")).alias("pos", "record"))
    return exploded.select(*base, (F.col("pos") + 1).cast("int").alias("ordinal"), "record")


def typed_records(recs: DataFrame, endpoint: str, parse_instants: bool = True) -> DataFrame:
    """Decode record text with the endpoint's declared schema."""
    schema = RECORD_SCHEMAS[endpoint]
    decoded = recs.withColumn("_r", F.from_json("record", schema))
    cols = []
    for f in schema.fields:
        c = F.col("_r")[f.name]
        if parse_instants and f.name in INSTANT_COLUMNS.get(endpoint, []):
            c = parse_instant(c)
        cols.append(c.alias(f.name))
    carried = [c for c in recs.columns if c != "record"]
    return decoded.select(*carried, *cols)


def latest_records(api: DataFrame, endpoint: str | None = None, typed: bool = True) -> DataFrame:
    """Records of the latest successful response per request.

    With an ``endpoint``, only its responses are read and, if ``typed``, records
    are decoded. Bodies (up to megabytes) are split into records where they are
    read; the join with the latest responses only moves records."""
    one = api if endpoint is None else api.where(F.col("endpoint") == endpoint)
    recs = records(successful(one))
    if endpoint is not None and typed:
        recs = typed_records(recs, endpoint)
    return recs.join(latest_responses(one), "response_id", "left_semi").select(*recs.columns)


def request_param(name: str) -> Column:
    """A numeric parameter of ``request_query`` (``session_key=9158``)."""
    return F.regexp_extract("request_query", rf"(?:^|&){name}=(-?\d+)(?:&|$)", 1).try_cast("long")


def segments_text(col: Column | str) -> Column:
    """A JSON array of segment codes as stored text ``{a,b,...}``; NULL
    elements are written NULL; a NULL array stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNotNull(), F.concat(F.lit("{"), F.array_join(c, ",", "NULL"), F.lit("}")))


# --- the same results stated in SQL (DuckDB, stored tables as views) ----------
# Successful responses, the latest per request, and their records (``e``: the
# element's JSON, ``ordinal``: its 1-based position).
RESPONSES_CTE = """
ok AS (SELECT * FROM api_responses
       WHERE http_status = 200 AND coalesce(json_valid(body), false)
         AND json_type(body) = 'ARRAY'),
latest AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY endpoint, request_query
                                 ORDER BY fetched_at DESC, response_id DESC) AS rn FROM ok)
  WHERE rn = 1),
ok_recs AS (SELECT response_id, endpoint, request_query, fetched_at,
                   unnest(range(1, CAST(json_array_length(body) AS BIGINT) + 1)) AS ordinal,
                   unnest(json_extract(body, '$[*]')) AS e
            FROM ok),
latest_recs AS (SELECT r.* FROM ok_recs r JOIN latest l ON l.response_id = r.response_id)"""


def field_sql(name: str, dtype, source: str = "e") -> str:
    """DuckDB expression decoding one record field as ``from_json`` does:
    numbers must be JSON numbers of a fitting kind, text takes any value."""
    path = f"'$.{name}'"
    if isinstance(dtype, (IntegerType, LongType)):
        t = "INTEGER" if isinstance(dtype, IntegerType) else "BIGINT"
        return (f"CASE WHEN json_type({source}, {path}) IN ('BIGINT', 'UBIGINT') "
                f"THEN try_cast(json_extract_string({source}, {path}) AS {t}) END")
    if isinstance(dtype, DoubleType):
        return (f"CASE WHEN json_type({source}, {path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
                f"THEN try_cast(json_extract_string({source}, {path}) AS DOUBLE) END")
    if isinstance(dtype, ArrayType):
        return (f"CASE WHEN json_type({source}, {path}) = 'ARRAY' THEN '{{' || array_to_string("
                f"list_transform(CAST(json_extract({source}, {path}) AS VARCHAR[]), "
                f"lambda x: coalesce(x, 'NULL')), ',') || '}}' END")
    return f"json_extract_string({source}, {path})"


def typed_fields_sql(endpoint: str, source: str = "e", parse_instants: bool = True) -> str:
    cols = []
    for f in RECORD_SCHEMAS[endpoint].fields:
        expr = field_sql(f.name, f.dataType, source)
        if parse_instants and f.name in INSTANT_COLUMNS.get(endpoint, []):
            expr = f"timezone('UTC', try_cast(trim({expr}) AS TIMESTAMPTZ))"
        cols.append(f'{expr} AS "{f.name}"')
    return ", ".join(cols)


def request_param_sql(name: str) -> str:
    return (f"try_cast(regexp_extract(request_query, '(?:^|&){name}=(-?[0-9]+)(?:&|$)', 1) "
            f"AS BIGINT)")

"""Value-type profiling of landed records and draft column types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from gridwalk.functions.text import strip_space
from gridwalk.sources.landed import RESPONSES_CTE, records, successful

INT_PATTERN = r"^[+-]?[0-9]+$"
# Text a decimal float parser accepts: digits with optional point and
# exponent, or the special values nan / inf / infinity (any case, signed).
FLOAT_PATTERN = r"(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?$"


def value_class(value: Column) -> Column:
    """INT, FLOAT, DATE or TEXT for one value rendered as text.

    Values come from decoding each record as a text map, which renders JSON
    integers as digits, other JSON numbers with a decimal point, and booleans,
    arrays and objects as text that is neither a number nor a date.
    """
    v = strip_space(value)
    date_only = F.try_to_timestamp(v, F.lit("yyyy-MM-dd"))
    with_time = F.try_to_timestamp(F.regexp_replace(v, " ", "T"), F.lit("yyyy-MM-dd'T'HH:mm:ss"))
    valid_date = v.rlike(DATE_PATTERN) & F.when(F.length(v) == 10, date_only.isNotNull()).otherwise(
        with_time.isNotNull())
    return (F.when(v.isNull() | (v == ""), "TEXT")
            .when(v.rlike(INT_PATTERN), "INT")
            .when(v.rlike(FLOAT_PATTERN), "FLOAT")
            .when(valid_date, "DATE")
            .otherwise("TEXT"))


def field_values(api: DataFrame) -> DataFrame:
    """(endpoint, field, value_class) for every field of every record of every
    successful response, repeats kept."""
    recs = records(successful(api))
    entries = recs.select("endpoint", F.explode(F.from_json("record", "map<string,string>"))
                          .alias("field", "value"))
    return entries.select("endpoint", "field", value_class(F.col("value")).alias("value_class"))


def profile_value_types(api: DataFrame) -> DataFrame:
    return (field_values(api).groupBy("endpoint", "field", "value_class")
            .agg(F.count(F.lit(1)).alias("n")))


def infer_schema(api: DataFrame) -> DataFrame:
    """Draft SQL type per (endpoint, field): REAL if any value is FLOAT, else
    INTEGER if all are INT, else DATE if all are DATE, else TEXT."""
    vals = field_values(api)
    c = F.col("value_class")
    agg = vals.groupBy("endpoint", "field").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.bool_or(c == "FLOAT").alias("any_float"),
        F.bool_and(c == "INT").alias("all_int"),
        F.bool_and(c == "DATE").alias("all_date"))
    sql_type = (F.when(F.col("any_float"), "REAL").when(F.col("all_int"), "INTEGER")
                .when(F.col("all_date"), "DATE").otherwise("TEXT"))
    return agg.select("endpoint", "field", sql_type.alias("sql_type"), "n_values")


def endpoint_sample(api: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` records per endpoint by fetched_at, response_id and
    ordinal. The rank filter lets the planner keep only the top ``n`` per
    endpoint in each partition before the shuffle, so a dominant endpoint
    never moves all its records to one task."""
    from pyspark.sql import Window
    recs = records(successful(api))
    w = Window.partitionBy("endpoint").orderBy("fetched_at", "response_id", "ordinal")
    ranked = recs.select("endpoint", "response_id", "ordinal", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= n).select("endpoint", F.col("rank").cast("int"),
                                                   "response_id", "ordinal")


# --- the same results stated in SQL (DuckDB, stored tables as views) ----------
VALUE_CLASSES_CTE = RESPONSES_CTE + f""",
kv AS (SELECT r.endpoint, j.key AS field, j.type AS jtype,
              trim(json_extract_string(j.value, '$')) AS v
       FROM ok_recs r, json_each(r.e) j WHERE json_type(r.e) = 'OBJECT'),
classes AS (
  SELECT endpoint, field, CASE
    WHEN jtype IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN 'INT'
    WHEN jtype = 'DOUBLE' THEN 'FLOAT'
    WHEN jtype <> 'VARCHAR' OR v = '' THEN 'TEXT'
    WHEN regexp_matches(v, '{INT_PATTERN}') THEN 'INT'
    WHEN regexp_matches(v, '{FLOAT_PATTERN}') THEN 'FLOAT'
    WHEN regexp_matches(v, '{DATE_PATTERN}') AND (
         (length(v) = 10 AND try_strptime(v, '%Y-%m-%d') IS NOT NULL) OR
         (length(v) > 10 AND try_strptime(replace(v, ' ', 'T'), '%Y-%m-%dT%H:%M:%S') IS NOT NULL))
      THEN 'DATE'
    ELSE 'TEXT' END AS value_class
  FROM kv)"""

PROFILE_VALUE_TYPES_SQL = f"""
WITH {VALUE_CLASSES_CTE}
SELECT endpoint, field, value_class, count(*) AS n FROM classes
GROUP BY endpoint, field, value_class
"""

INFER_SCHEMA_SQL = f"""
WITH {VALUE_CLASSES_CTE}
SELECT endpoint, field,
       CASE WHEN bool_or(value_class = 'FLOAT') THEN 'REAL'
            WHEN bool_and(value_class = 'INT') THEN 'INTEGER'
            WHEN bool_and(value_class = 'DATE') THEN 'DATE'
            ELSE 'TEXT' END AS sql_type,
       count(*) AS n_values
FROM classes GROUP BY endpoint, field
"""

ENDPOINT_SAMPLE_SQL = f"""
WITH {RESPONSES_CTE}
SELECT endpoint, CAST(rank AS INTEGER) AS rank, response_id, CAST(ordinal AS INTEGER) AS ordinal
FROM (SELECT endpoint, response_id, ordinal,
             row_number() OVER (PARTITION BY endpoint ORDER BY fetched_at, response_id, ordinal)
               AS rank
      FROM ok_recs)
WHERE rank <= 50
"""

"""Parse and validate JSON responses from the data provider's API.

Each response is validated independently within its row, so a bad response never fails a run and
observations are cast before any shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    from_json,
    get,
    get_json_object,
    inline,
    shiftright,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from macroloom.functions.calendar import MINUTE, parse_instant, time_bucket
from macroloom.functions.documents import parse_object
from macroloom.functions.evaluation import with_pushdown_barrier, let
from macroloom.operators.joins import skew_safe_join
from macroloom.operators.runs import with_previous_value
from macroloom.operators.vintages import get_latest_per_key
from macroloom.schemas import INT, LONG, RAW_OBSERVATIONS, STRING, TIMESTAMP, struct_of

DEFAULT_START = date(2000, 1, 1)

# The provider's sentinel end date for a value that is still current.
OPEN_END_DATE = date(9999, 12, 31)

HTTP_OK = 200

# Sort order of responses within a series.
FETCH_ORDER = ("fetched_at", "response_id")

# A plain cast would also accept dates like 2024-1 and numbers like 1d or NaN.
DATE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}\z"
DECIMAL_PATTERN = r"^ *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"

UNPARSED_OBSERVATION = struct_of(
    date=STRING, realtime_end=STRING, realtime_start=STRING, value=STRING
)
RESPONSE_BODY = struct_of(observations=ArrayType(UNPARSED_OBSERVATION))

VALIDATION_RESULT = struct_of(
    reason=STRING, missing_fields=ArrayType(STRING), n_bad=LONG
)

METADATA_BODY = struct_of(seriess=ArrayType(STRING))
_DESCRIPTION = struct_of(
    title=STRING,
    frequency_short=STRING,
    seasonal_adjustment_short=STRING,
    notes=STRING,
    popularity=INT,
)
METADATA_ENTRY = struct_of(_DESCRIPTION, last_updated=STRING)
METADATA = struct_of(_DESCRIPTION, last_updated=TIMESTAMP)


def cast_fields_sql(prefix: str = "") -> dict[str, str]:
    """Return SQL to cast each observation field. Invalid values and open end dates become null."""

    def cast_date_sql(name: str, condition: str = "true") -> str:
        is_date = f"{condition} AND {prefix}{name} RLIKE r'{DATE_PATTERN}'"
        return f"if({is_date}, try_cast({prefix}{name} AS DATE), NULL)"

    number = f"try_cast({prefix}value AS DOUBLE)"
    is_number = (
        f"{prefix}value RLIKE r'{DECIMAL_PATTERN}' AND abs({number}) < double('inf')"
    )
    return {
        "date": cast_date_sql("date"),
        "value": f"if({is_number}, {number}, NULL)",
        "realtime_start": cast_date_sql("realtime_start"),
        "realtime_end": cast_date_sql(
            "realtime_end", f"{prefix}realtime_end != '{OPEN_END_DATE}'"
        ),
    }


def cast_observation_sql(raw: str) -> str:
    """Return SQL that casts a struct of string fields to a typed observation."""
    fields = (f"{sql} AS {name}" for name, sql in cast_fields_sql(f"{raw}.").items())
    return f"struct({', '.join(fields)})"


def has_invalid_date_sql(raw: str, typed: str) -> str:
    """Return a SQL predicate that is true if any non-null date field failed to parse."""
    return f"""({typed}.date IS NULL AND {raw}.date IS NOT NULL
        OR {typed}.realtime_start IS NULL AND {raw}.realtime_start IS NOT NULL
        OR {typed}.realtime_end IS NULL AND {raw}.realtime_end != '{OPEN_END_DATE}') IS TRUE"""


def missing_fields(is_missing: Callable[[str], str]) -> str:
    """Return SQL for a sorted array of the observation field names that satisfy ``is_missing``."""
    field_exprs = (
        f"if({is_missing(name)}, '{name}', NULL)" for name in UNPARSED_OBSERVATION.names
    )
    return f"array_compact(array({', '.join(field_exprs)}))"


def with_validation_result(deliveries: DataFrame) -> DataFrame:
    """Add the validation result to each delivery of a series.

    ``deliveries`` must have ``fault`` (the read error, or null), ``missing_fields``,
    ``n_bad_days`` and ``n_null_dates``. The result has ``reason`` (null if valid) and the detail
    columns ``missing_fields`` and ``n_bad``.
    """
    reason = """CASE WHEN fault IS NOT NULL THEN fault
                     WHEN size(missing_fields) > 0 THEN 'missing_field'
                     WHEN n_bad_days > 0 THEN 'bad_date'
                     WHEN n_null_dates > 0 THEN 'null_date' END"""
    n_bad = "CASE reason WHEN 'bad_date' THEN n_bad_days WHEN 'null_date' THEN n_null_dates END"
    return deliveries.withColumn("reason", expr(reason)).selectExpr(
        "* EXCEPT (fault, missing_fields, n_bad_days, n_null_dates)",
        "if(reason = 'missing_field', missing_fields, NULL) AS missing_fields",
        f"bigint({n_bad}) AS n_bad",
    )


def build_registry_lookup(registry: DataFrame) -> DataFrame:
    """Select the registry columns to left join onto deliveries, plus a ``registered`` flag."""
    return registry.selectExpr(
        "series_id", "category", "frequency", "true AS registered"
    )


def reject_unregistered(validated: DataFrame) -> DataFrame:
    """Reject deliveries with no match in ``build_registry_lookup``, overriding any prior result."""
    overrides = {
        "reason": expr("if(registered, reason, 'unregistered')"),
        "missing_fields": expr("if(registered, missing_fields, NULL)"),
        "n_bad": expr("if(registered, n_bad, NULL)"),
    }
    return validated.withColumns(overrides).drop("registered")


def parse_responses(responses: DataFrame, start: date = DEFAULT_START) -> DataFrame:
    """Parse and validate each response (see ``with_validation_result``).

    ``observations`` holds the typed observations dated on or after ``start`` and ``n_rows`` counts
    them; both are null for a rejected response. Observations before ``start`` are validated too.
    """
    document = parse_object(
        expr(f"if(http_status = {HTTP_OK}, body, NULL)"), RESPONSE_BODY
    )
    missing_sql = missing_fields(
        lambda name: f"size(texts) > 0 AND forall(texts, text -> text.{name} IS NULL)"
    )
    parse_result = let(
        f"""struct(
            CASE WHEN NOT http_status <=> {HTTP_OK} THEN 'http_error'
                 WHEN parsed IS NULL OR exists(texts, text -> text IS NULL) THEN 'malformed'
            END AS fault,
            {missing_sql} AS missing_fields,
            size(filter(typed, (one, i) -> {has_invalid_date_sql("texts[i]", "one")})) AS n_bad_days,
            size(filter(texts, text -> text.date IS NULL)) AS n_null_dates,
            filter(typed, one -> one.date >= DATE '{start}') AS kept)""",
        parsed="document",
        texts="coalesce(parsed.observations, array())",
        typed=f"transform(texts, text -> {cast_observation_sql('text')})",
    )
    parsed = responses.withColumn("document", document).select(
        *responses.columns, inline(array(parse_result))
    )
    return with_validation_result(parsed).selectExpr(
        "* EXCEPT (kept)",
        "if(reason IS NULL, kept, NULL) AS observations",
        "if(reason IS NULL, bigint(size(kept)), NULL) AS n_rows",
    )


def check_responses(
    responses: DataFrame, registry: DataFrame, start: date = DEFAULT_START
) -> DataFrame:
    """Parse responses in their input partitions, then validate them against the registry.

    Response bodies are dropped before the registry join, so they are never shuffled.
    """
    content_columns = {
        "observations": expr("if(reason IS NULL, observations, NULL)"),
        "n_rows": expr("if(reason IS NULL, n_rows, NULL)"),
    }
    parsed = parse_responses(responses, start).drop("body")
    lookup = build_registry_lookup(registry)
    joined = skew_safe_join(
        parsed, lookup, "series_id", ["response_id"], "left", responses
    )
    return reject_unregistered(joined).withColumns(content_columns)


def get_latest_nonempty_responses(validated: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the latest valid, non-empty response for each series."""
    nonempty = validated.filter("n_rows > 0").select(
        "series_id", *FETCH_ORDER, *columns
    )
    return get_latest_per_key(nonempty, ["series_id"], FETCH_ORDER)


def with_previous_response_value(
    responses: DataFrame, value: Column, name: str
) -> DataFrame:
    """Add column ``name`` with the last non-null ``value`` from the series' earlier responses.

    To limit skew, each series is bucketed by minute, and responses sharing a timestamp by ID range.
    """
    id_range = struct("fetched_at", shiftright("response_id", 8))
    buckets = [time_bucket("fetched_at", MINUTE), id_range]
    return with_previous_value(
        responses, ["series_id"], FETCH_ORDER, buckets, value, name
    )


def explode_observations(validated: DataFrame) -> DataFrame:
    """Explode validated responses into one raw observation per row."""
    return validated.select("*", inline("observations")).select(*RAW_OBSERVATIONS.names)


def extract_observations(
    responses: DataFrame, registry: DataFrame, start: date = DEFAULT_START
) -> DataFrame:
    """Return the raw observations that ingesting ``responses`` would store."""
    latest = get_latest_nonempty_responses(
        parse_responses(responses, start), "observations"
    )
    return explode_observations(latest.join(registry, "series_id"))


def with_metadata(responses: DataFrame) -> DataFrame:
    """Replace ``metadata_body`` with ``metadata``: its first entry, or null if parsing fails."""
    first_entry = get(parse_object("metadata_body", METADATA_BODY)["seriess"], 0)
    is_object = get_json_object("metadata_body", "$.seriess").startswith("[{")
    entry = from_json(when(is_object, first_entry), METADATA_ENTRY)
    typed = col("metadata").withField(
        "last_updated", parse_instant("metadata.last_updated")
    )
    return (
        responses.withColumn("metadata", with_pushdown_barrier(entry))
        .withColumn("metadata", typed)
        .drop("metadata_body")
    )

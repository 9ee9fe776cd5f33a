"""Parse price service responses: JSON bodies of the form ``{"data": [{"date", "nav"}, ...]}``."""

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundloom.functions.numeric import is_finite_positive
from fundloom.functions.parsing import matches_fully, parse_day_first_date
from fundloom.functions.text import empty_to_null
from fundloom.operators.frames import with_columns_no_pushdown

FAILED, MALFORMED, EMPTY, USABLE = OUTCOMES = ("failed", "malformed", "empty", "usable")

# Deduplication keeps the quote that sorts highest on these columns for each scheme and date.
PRECEDENCE = ("fetched_at", "fetch_id", "nav")

_HTTP_OK = 200
_END_SENTINEL = f"seal_{uuid.uuid4().hex}"
_ELEMENT_SCHEMA = "struct<date: string, nav: string>"
_PRICE_PATTERN = r"[0-9]+(\.[0-9]+)?"
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_UNQUOTED_FIELD = rf'("(?:date|nav)"\s*:\s*)({_JSON_NUMBER})(?=\s*[,}}])'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def _parse_body(element_type: str) -> Column:
    """Parse the body into a struct with ``data``; null unless it is exactly one matching object.

    ``from_json`` ignores anything after the first value. To detect trailing content, the body is
    wrapped in an array ending in a unique sentinel, and must be the only element before it.
    ``from_json`` also reformats numbers (``12.50`` becomes ``12.5``), so unquoted dates and prices
    are quoted first.
    """
    body = F.regexp_replace("body", _UNQUOTED_FIELD, '$1"$2"')
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"{_END_SENTINEL}":['),
            body,
            F.lit(f',{{"{_END_SENTINEL}":true}}]}}'),
        ),
        f"{_END_SENTINEL} array<struct<data: array<{element_type}>, {_END_SENTINEL}: boolean>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(parsed: Column) -> Column:
        is_valid = (
            F.get(parsed[_END_SENTINEL], 1)[_END_SENTINEL] & parsed["corrupt"].isNull()
        )
        return F.when(is_valid, F.get(parsed[_END_SENTINEL], 0))

    # Bind the envelope to a lambda variable so it is parsed once rather than once per reference.
    return F.get(F.transform(F.array(envelope), unwrap), 0)


def parse_fetches(payloads: DataFrame) -> DataFrame:
    """Replace each fetch's status and body with its ``outcome`` and parsed ``data`` elements.

    An array that mixes objects with other values is marked malformed, but its objects are kept.
    """
    is_http_ok = F.col("http_status").eqNullSafe(_HTTP_OK)
    response = F.col("answer")
    data = F.col("answer.data")
    outcome = (
        F.when(~is_http_ok, FAILED)
        .when(response.isNull() | F.exists(data, F.isnull), MALFORMED)
        .when(F.array_size(data) > 0, USABLE)
        .otherwise(EMPTY)
    )
    fallback_data = F.transform(
        _parse_body("string")["data"], lambda text: F.from_json(text, _ELEMENT_SCHEMA)
    )
    elements = F.when(is_http_ok & response.isNull(), fallback_data).otherwise(data)
    responses = payloads.withColumn(
        "answer", F.when(is_http_ok, _parse_body(_ELEMENT_SCHEMA))
    )
    parsed = with_columns_no_pushdown(responses, {"outcome": outcome, "data": elements})
    return parsed.drop("http_status", "body", "answer")


def _latest_fetch_value(value: Column | str) -> Column:
    return F.max_by(value, F.struct("fetched_at", "fetch_id"))


def summarise_fetch_outcomes(fetches: DataFrame) -> DataFrame:
    """Return each scheme's fetch counts by outcome, latest outcome and last usable fetch time."""
    outcome = F.col("outcome")
    return fetches.groupBy("scheme_code").agg(
        F.count("*").alias("n_fetches"),
        *[F.count_if(outcome == name).alias(f"n_{name}") for name in OUTCOMES],
        _latest_fetch_value(outcome).alias("last_outcome"),
        F.max(F.when(outcome == USABLE, F.col("fetched_at"))).alias("last_usable_at"),
    )


def flatten_latest_responses(fetches: DataFrame) -> DataFrame:
    """Explode each scheme's latest usable response to one row per element, keeping raw strings."""
    latest = (
        fetches.filter(F.col("outcome") == USABLE)
        .groupBy("scheme_code")
        .agg(_latest_fetch_value(F.struct("scheme_name", "data")).alias("answer"))
    )
    return latest.select(
        "scheme_code", "answer.scheme_name", F.inline("answer.data")
    ).select(
        empty_to_null("date").alias("date"),
        empty_to_null("nav").alias("nav"),
        "scheme_name",
        "scheme_code",
    )


def parse_elements(fetches: DataFrame) -> DataFrame:
    """Explode the elements, parse ``date`` and ``nav``, and flag valid quotes with ``is_quote``.

    A fetch without elements keeps one row, with a null ``position``, so that it can be reported.
    """
    price_text = F.col("element.nav")
    parsed_cols = {
        "date": parse_day_first_date(F.col("element.date")),
        "nav": F.when(
            matches_fully(price_text, _PRICE_PATTERN), price_text.try_cast("double")
        ),
    }
    elements = fetches.select(
        "*", F.posexplode_outer("data").alias("position", "element")
    )
    typed = with_columns_no_pushdown(elements, parsed_cols).drop(
        "data", "element", "scheme_name"
    )
    is_quote = F.col("date").isNotNull() & is_finite_positive(F.col("nav"))
    return typed.withColumn("is_quote", is_quote.eqNullSafe(True))


def summarise_skipped_content(elements: DataFrame) -> DataFrame:
    """Count total and skipped elements for fetches that were unusable or had invalid quotes."""
    return (
        elements.groupBy("fetch_id", "scheme_code", "fetched_at", "outcome")
        .agg(
            F.count("position").alias("n_elements"),
            (F.count("position") - F.count_if("is_quote")).alias("n_skipped"),
        )
        .filter((F.col("outcome") != USABLE) | (F.col("n_skipped") > 0))
    )


def filter_valid_quotes(elements: DataFrame) -> DataFrame:
    """Keep elements with a valid date and a positive price; a scheme and date may repeat."""
    return elements.filter("is_quote").select("scheme_code", "date", *PRECEDENCE)


def deduplicate_quotes(quotes: DataFrame) -> DataFrame:
    """Keep the quote with the highest ``PRECEDENCE`` for each scheme and date."""
    by_day = quotes.groupBy("scheme_code", "date")
    return by_day.agg(F.max(F.struct(*PRECEDENCE)).alias("winner")).select(
        "scheme_code", "date", "winner.*"
    )


def latest_nav(quotes: DataFrame) -> DataFrame:
    """Return each scheme's latest NAV and its return since the previous quoted date.

    ``last_quotes`` holds the two latest deduplicated quotes. This is the only state needed to
    update the row incrementally, even when new quotes arrive out of order.
    """
    latest_first = Window.partitionBy("scheme_code").orderBy(F.desc("date"))
    sorted_quotes = F.sort_array(
        F.collect_list(F.struct("date", *PRECEDENCE)), asc=False
    )
    latest = F.get("last_quotes", 0)
    previous = F.get("last_quotes", 1)
    return (
        deduplicate_quotes(quotes)
        .withColumn("place", F.row_number().over(latest_first))
        .filter("place <= 2")
        .groupBy("scheme_code")
        .agg(sorted_quotes.alias("last_quotes"))
        .select(
            "scheme_code",
            latest["date"].alias("nav_date"),
            latest["nav"].alias("nav"),
            previous["date"].alias("previous_date"),
            (latest["nav"] / previous["nav"] - 1).alias("daily_return"),
            "last_quotes",
        )
    )

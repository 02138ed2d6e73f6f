"""Parse the raw HTTP responses from a paginated API pull."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    from_json,
    inline_outer,
    json_array_length,
    lit,
    posexplode,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from impactband import schemas
from impactband.operators.works import (
    STRATUM_KEYS,
    has_title,
    paper_fields,
    subfield_names,
)

_HTTP_OK = 200
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Sort key giving the position of each work record within a pull.
PULL_ORDER = ("requested_year", "subfield_id", "page", "reply_id", "result_no")


def _is_single_json_object(body: Column) -> Column:
    """Check that the body is one complete JSON object, since ``from_json`` tolerates truncated and trailing text.

    A body is one complete value if and only if wrapping it in an array gives length 2 with one extra element
    and length 3 with two. A body that closes the array early gives the same length in both cases.
    """
    len_a, len_b = (
        json_array_length(concat(lit("["), body, lit(suffix)))
        for suffix in (",0]", ",0,0]")
    )
    return coalesce(body.rlike(r"^\s*\{") & (len_a == 2) & (len_b == 3), lit(False))


def _parse_results(body: Column, work_schema: StructType) -> Column:
    """Parse a page's works, falling back to per-element parsing if a non-object element breaks the fast path."""

    def parse_as(element_type: DataType) -> Column:
        return from_json(
            body, StructType().add("results", ArrayType(element_type)), _STRICT_JSON
        )["results"]

    fallback = transform(
        parse_as(StringType()), lambda text: from_json(text, work_schema, _STRICT_JSON)
    )
    return coalesce(parse_as(work_schema), fallback)


def parse_responses(responses: DataFrame, *work_fields: str) -> DataFrame:
    """Add the parsed works as ``results`` for valid responses, and a failure ``reason`` for invalid ones.

    If ``work_fields`` is given, only those fields of each work are parsed.
    """
    work_schema = StructType(
        [schemas.WORK[name] for name in work_fields or schemas.WORK.names]
    )
    body = col("body")
    is_http_ok = col("status") == _HTTP_OK
    page = struct(_parse_results(body, work_schema).alias("results"))
    reason = (
        when(col("results").isNotNull(), lit(None))
        .when(~is_http_ok, concat(lit("status_"), "status"))
        .when(body.isNull(), "no_body")
        .when(_is_single_json_object(body), "no_results")
        .otherwise("broken_json")
    )
    # The single-row generator blocks predicate pushdown, which would make later filters parse the body again.
    valid_page = inline_outer(
        array(when(is_http_ok & _is_single_json_object(body), page))
    )
    return responses.select("*", valid_page).withColumn("reason", reason)


def deduplicate_responses(parsed: DataFrame) -> DataFrame:
    """Deduplicate parsed responses by ``reply_id``. Only invalid ones keep their body, to reduce shuffle size."""
    invalid_body = when(col("reason").isNotNull(), col("body"))
    return parsed.withColumn("body", invalid_body).dropDuplicates(["reply_id"])


def get_invalid_responses(parsed: DataFrame) -> DataFrame:
    """Return the responses to quarantine, with their original columns and failure reason."""
    return parsed.filter(col("reason").isNotNull()).drop("results")


def reply_papers(parsed: DataFrame, subfields: DataFrame) -> DataFrame:
    """Return one paper row per result that has an id and a title, including the :data:`PULL_ORDER` columns."""
    results = parsed.select(
        col("year").alias("requested_year"),
        "subfield_id",
        "page",
        "reply_id",
        posexplode("results").alias("result_no", "work"),
    )
    works = results.select(*PULL_ORDER, "work.*").filter(
        col("id").isNotNull() & has_title()
    )
    enriched = works.select(*PULL_ORDER, *paper_fields()).join(
        subfield_names(subfields), "subfield_id", "left"
    )
    return enriched.select(*PULL_ORDER, *schemas.PAPER_COLUMNS)


def stratum_progress(responses: DataFrame, strata: DataFrame) -> DataFrame:
    """Count responses, retries, pages and failed pages for each planned stratum, and derive its state."""
    is_valid = col("results").isNotNull().alias("usable")
    attempts = (
        parse_responses(responses, "id")
        .select(*STRATUM_KEYS, "page", "reply_id", "attempt", is_valid)
        .distinct()
    )
    pages = attempts.groupBy(*STRATUM_KEYS, "page").agg(
        count("*").alias("n_replies"),
        count_if(col("attempt") > 1).alias("n_retries"),
        bool_or("usable").alias("delivered"),
    )
    counts = pages.groupBy(*STRATUM_KEYS).agg(
        F.sum("n_replies").alias("n_replies"),
        F.sum("n_retries").alias("n_retries"),
        count("*").alias("n_pages"),
        count_if(~col("delivered")).alias("n_failed_pages"),
    )
    state = (
        when(col("n_replies") == 0, "not_started")
        .when(col("n_failed_pages") > 0, "failed")
        .otherwise("done")
    )
    return (
        strata.join(counts, list(STRATUM_KEYS), "left")
        .fillna(0)
        .withColumn("state", state)
    )


def stratum_purity(responses: DataFrame, subfields: DataFrame) -> DataFrame:
    """Count the results for each requested subfield by the subfield and field of their primary topic."""

    def get_display_name(level: str) -> Column:
        return coalesce(col(f"topic.{level}.display_name"), lit("(none)")).alias(
            f"found_{level}"
        )

    results = parse_responses(responses, "primary_topic").select(
        "reply_id",
        "subfield_id",
        posexplode("results.primary_topic").alias("result_no", "topic"),
    )
    keys = ["subfield_id", "found_subfield", "found_field"]
    counts = (
        results.select(
            "reply_id",
            "result_no",
            "subfield_id",
            get_display_name("subfield"),
            get_display_name("field"),
        )
        .distinct()
        .groupBy(*keys)
        .agg(count("*").alias("n_results"))
    )
    as_requested = (
        col("found_subfield").eqNullSafe(col("subfield")).alias("as_requested")
    )
    return counts.join(subfield_names(subfields), "subfield_id", "left").select(
        *keys, "n_results", as_requested
    )

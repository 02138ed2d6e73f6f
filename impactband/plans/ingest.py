"""Ingest jobs that size a pull, build paper tables from raw records and refresh those tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    least,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import StructType

from impactband import schemas
from impactband.functions.citations import citations_after, window_complete
from impactband.functions.text import last_segment
from impactband.operators import replies, works
from impactband.operators.keyed import first_per_key
from impactband.operators.sampling import draw_sample
from impactband.operators.works import STRATUM_KEYS
from impactband.runtime import cached, run_concurrently
from impactband.schemas import PAPER_COLUMNS
from impactband.settings import FIELD_ID_SUFFIX, SEED, YEARS
from impactband.sources.storage import (
    get_current_version,
    resolve_output_dir,
    publish,
    publish_csv,
)
from impactband.sources.strata import StratumStore, stratum_partition_column
from impactband.sources.tables import (
    read_parquet,
    read_stratum_files,
    read_table,
    read_works_json,
    table_path,
)

PULL_SAMPLE_SIZE = 800

_DRAW_RECORD = (
    "year int, subfield_id string, n_eligible bigint, n_untitled bigint, n_drawn bigint"
)


def works_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the field's English articles per study year, using the latest record for each work."""
    is_in_scope = works.is_english_article() & col("primary_topic.field.id").endswith(
        FIELD_ID_SUFFIX
    )
    year = when(is_in_scope, col("publication_year")).alias("year")
    latest_works = works.get_latest_records(
        read_table(spark, data_dir, "raw_works"), year
    )
    counts = [
        struct(lit(y).alias("year"), count_if(col("year") == y).alias("n_works"))
        for y in YEARS
    ]
    return latest_works.agg(array(*counts).alias("years")).select(inline("years"))


def list_subfields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the field's subfields by descending size, with the number of works ingested for each."""
    latest_works = works.get_latest_records(
        read_table(spark, data_dir, "raw_works"), *works.flat_fields("subfield_id")
    )
    ingested_counts = latest_works.groupBy("subfield_id").agg(
        count("*").alias("n_landed")
    )
    # The subfield list is a small, fixed taxonomy, so an unpartitioned window is safe at any scale.
    size_rank = row_number().over(Window.orderBy(desc("works_count"), "id"))
    ranked_subfields = works.study_subfields(
        read_table(spark, data_dir, "subfields")
    ).select(
        col("id").alias("subfield_id"),
        last_segment(col("id")).alias("code"),
        "display_name",
        "works_count",
        size_rank.alias("place"),
    )
    return ranked_subfields.join(ingested_counts, "subfield_id", "left").fillna(
        0, ["n_landed"]
    )


def forward_window_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each work's citation counts for the first and second year after publication, and their sum."""
    counts = col("counts_by_year")
    year = col("publication_year")
    latest_works = works.get_latest_records(
        read_table(spark, data_dir, "raw_works"),
        year.alias("year"),
        citations_after(counts, year, 1).alias("first_year"),
        citations_after(counts, year, 2).alias("second_year"),
    )
    return latest_works.withColumns(
        {
            "cites_2yr": col("first_year") + col("second_year"),
            "window_complete": window_complete(col("year")),
        }
    )


def build_paper_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    works_json: str | None = None,
) -> DataFrame:
    """Flatten all eligible records into the paper table and publish it, replacing any previous version.

    Records are read from the JSON Lines at ``works_json`` if given, otherwise from the ``raw_works`` table.
    """
    records = (
        read_works_json(spark, works_json)
        if works_json
        else read_table(spark, data_dir, "raw_works")
    )
    papers = works.paper_table(records, read_table(spark, data_dir, "subfields"))
    return publish(papers, table_path(resolve_output_dir(spark, out_dir), "papers"))


def _get_pending_records(
    store: StratumStore, data_dir: str, years: Sequence[int]
) -> tuple[DataFrame, DataFrame]:
    """Return the pending strata for ``years`` and their eligible records."""
    subfields = read_table(store.spark, data_dir, "subfields")
    pending = store.pending(works.planned_strata(subfields, years))
    records = works.eligible_records(
        read_table(store.spark, data_dir, "raw_works"), subfields
    )
    return pending, records.filter(col("year").isin(*years)).join(
        pending, list(STRATUM_KEYS), "left_semi"
    )


def pull_stratified_sample(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sample_size: int = PULL_SAMPLE_SIZE,
    seed: int = SEED,
    years: Sequence[int] = YEARS,
) -> DataFrame:
    """Sample up to ``sample_size`` works per year and subfield and publish them as a paper table.

    Equal sample sizes keep large subfields from dominating small ones. Untitled works are dropped after
    sampling to avoid biasing the sample. Strata already stored in ``out_dir`` for this size and seed
    are skipped. Returns the eligible, untitled, sampled and written counts for each stratum.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    store = StratumStore(
        spark, f"{out_dir}/sampled_strata/size_{sample_size}_seed_{seed}"
    )
    pending, records = _get_pending_records(store, data_dir, years)
    if not pending.isEmpty():
        with cached(works.deduplicate_within_strata(records)) as unique_works:
            stratum_counts = unique_works.groupBy(*STRATUM_KEYS).agg(
                count("*").alias("n_eligible"),
                count_if(~works.has_title()).alias("n_untitled"),
                least(count("*"), lit(sample_size)).alias("n_drawn"),
            )
            sampled_works = draw_sample(
                unique_works, STRATUM_KEYS, sample_size, seed
            ).filter(works.has_title())
            store.add(
                pending.join(stratum_counts, list(STRATUM_KEYS), "left").fillna(0),
                sampled_works,
            )

    stored_rows = store.rows()
    publish(
        first_per_key(stored_rows, ["id"], STRATUM_KEYS).select(*PAPER_COLUMNS),
        table_path(out_dir, "papers"),
    )
    row_counts = stored_rows.groupBy(*STRATUM_KEYS).agg(count("*").alias("n_written"))
    return (
        store.finished(StructType.fromDDL(_DRAW_RECORD))
        .join(row_counts, list(STRATUM_KEYS), "left")
        .fillna(0)
    )


def pull_strata(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    years: Sequence[int] = YEARS,
) -> DataFrame:
    """Write all titled, eligible works in the pending strata for ``years``, without sampling.

    Returns the row count and citation total of each stored stratum, and the number of the run that wrote it.
    """
    store = StratumStore(spark, f"{resolve_output_dir(spark, out_dir)}/strata")
    pending, records = _get_pending_records(store, data_dir, years)
    if not pending.isEmpty():
        store.add(
            pending, works.deduplicate_within_strata(records.filter(works.has_title()))
        )
    return (
        store.rows()
        .groupBy(*STRATUM_KEYS)
        .agg(
            count("*").alias("n_rows"),
            coalesce(F.sum("cites_total"), lit(0)).alias("cites_total"),
            F.max("written_by").alias("written_by"),
        )
    )


def resume_stratum_pull(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stop_after: int = 2020,
) -> DataFrame:
    """Pull the years through ``stop_after``, resume with the rest, then rerun to confirm nothing is pending."""
    out_dir = resolve_output_dir(spark, out_dir)
    pull_strata(
        spark, data_dir, out_dir, [year for year in YEARS if year <= stop_after]
    )
    pull_strata(spark, data_dir, out_dir)
    return pull_strata(spark, data_dir, out_dir)


def ingest_api_replies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse raw API responses into paper rows partitioned by stratum, and quarantine invalid responses."""
    out_dir = resolve_output_dir(spark, out_dir)
    raw_responses = read_table(spark, data_dir, "api_replies")
    with cached(
        replies.deduplicate_responses(replies.parse_responses(raw_responses))
    ) as parsed_responses:
        papers = replies.reply_papers(
            parsed_responses, read_table(spark, data_dir, "subfields")
        ).select(
            "reply_id",
            "result_no",
            *PAPER_COLUMNS,
            stratum_partition_column("requested_year"),
        )
        published_papers, _ = run_concurrently(
            spark,
            lambda: publish(papers, f"{out_dir}/reply_papers", ["stratum"]),
            lambda: publish(
                replies.get_invalid_responses(parsed_responses),
                f"{out_dir}/quarantined_replies",
            ),
        )
    return published_papers.drop("stratum")


def pull_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each planned stratum as done, failed or not started, to show what remains for a restart."""
    strata = works.planned_strata(read_table(spark, data_dir, "subfields"))
    return replies.stratum_progress(read_table(spark, data_dir, "api_replies"), strata)


def check_stratum_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each returned work's subfield matches the requested subfield."""
    raw_responses = read_table(spark, data_dir, "api_replies")
    return replies.stratum_purity(
        raw_responses, read_table(spark, data_dir, "subfields")
    )


def consolidate_strata(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pulls_dir: str | None = None,
) -> DataFrame:
    """Merge each pull's stratum files into one table and deduplicate by id, keeping the entire first row.

    Rows are read from ``pulls_dir`` (one directory per pull) if given, otherwise from the ``stratum_rows`` table.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    rows = (
        read_stratum_files(spark, pulls_dir)
        if pulls_dir
        else read_table(spark, data_dir, "stratum_rows")
    )
    unique_rows = first_per_key(
        rows, ["pull_name", "id"], ["file_name", "row_no"], count_as="n_copies"
    )
    # Partition by a copy of pull_name, because partition paths cannot distinguish an empty string from null.
    output_rows = unique_rows.select(
        "pull_name",
        "id",
        "file_name",
        *PAPER_COLUMNS[1:],
        "n_copies",
        col("pull_name").alias("pull"),
    )
    published_rows = publish(output_rows, f"{out_dir}/consolidated", ["pull"]).drop(
        "pull"
    )
    yearly_counts = published_rows.groupBy("pull_name", "year").agg(
        count("*").alias("n_rows")
    )
    publish_csv(yearly_counts, f"{out_dir}/reports/rows_per_year")
    return published_rows


def refresh_paper_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert newly fetched records into the stored paper table and publish a new version.

    The stored table is initialised from ``papers``. Previous versions remain readable. Each upsert
    also records the ``action`` taken on every row, in a column that is not part of the paper schema.
    """
    path = table_path(resolve_output_dir(spark, out_dir), "papers")
    if get_current_version(spark, path) is None:
        publish(read_table(spark, data_dir, "papers"), path)
    records = read_table(spark, data_dir, "raw_works")
    incoming = works.incoming_papers(records, read_table(spark, data_dir, "subfields"))
    return publish(
        works.upsert_papers(read_parquet(spark, path, schemas.PAPERS), incoming), path
    )

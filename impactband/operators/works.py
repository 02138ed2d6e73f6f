"""Flatten nested catalogue records into paper rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, struct, when

from impactband.functions.citations import two_year_citations
from impactband.operators.keyed import first_per_key, last_per_key
from impactband.schemas import PAPER_COLUMNS
from impactband.settings import FIELD_ID_SUFFIX, LANGUAGE, WORK_TYPE, YEARS

STRATUM_KEYS = ("year", "subfield_id")


def flat_fields(*names: str) -> list[Column]:
    """Extract the named fields of a nested record as flat columns. A null at any level gives null."""
    paths = {
        "id": "id",
        "title": "title",
        "year": "publication_year",
        "subfield_id": "primary_topic.subfield.id",
        "topic": "primary_topic.display_name",
        "venue": "primary_location.source.display_name",
        "n_references": "referenced_works_count",
        "cites_total": "cited_by_count",
    }

    def extract_field(name: str) -> Column:
        if name == "cites_2yr":
            return two_year_citations(col("counts_by_year"), col("publication_year"))
        return col(paths[name])

    return [extract_field(name).alias(name) for name in names]


def paper_fields() -> list[Column]:
    """Extract all paper columns except ``subfield``, which comes from the subfield lookup table."""
    return flat_fields(*(name for name in PAPER_COLUMNS if name != "subfield"))


def has_title() -> Column:
    """Check that the title is neither null nor empty. Whitespace-only titles are accepted."""
    return col("title").isNotNull() & (col("title") != "")


def is_english_article() -> Column:
    """Check whether a record exactly matches the study's work type and language."""
    return (col("type") == WORK_TYPE) & (col("language") == LANGUAGE)


def is_eligible() -> Column:
    """Check whether a record is an English article from the study period with at least one reference."""
    in_study_period = col("publication_year").between(YEARS[0], YEARS[-1])
    return is_english_article() & in_study_period & (col("referenced_works_count") > 0)


def study_subfields(subfields: DataFrame) -> DataFrame:
    """Filter the subfield lookup table to the study's field."""
    return subfields.filter(col("field_id").endswith(FIELD_ID_SUFFIX))


def subfield_names(subfields: DataFrame) -> DataFrame:
    """Return a ``subfield_id`` to ``subfield`` lookup for joining to flattened records."""
    return subfields.select(
        col("id").alias("subfield_id"), col("display_name").alias("subfield")
    )


def planned_strata(subfields: DataFrame, years: Sequence[int] = YEARS) -> DataFrame:
    """Return one row per year and subfield in the study."""
    return study_subfields(subfields).select(
        explode(lit(list(years))).alias("year"), col("id").alias("subfield_id")
    )


def get_latest_records(works: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``id`` and ``columns`` from each work's latest record. Other columns are pruned before the shuffle."""
    return last_per_key(
        works.select("id", "fetched_at", *columns), ["id"], ["fetched_at"]
    ).drop("fetched_at")


def eligible_records(works: DataFrame, subfields: DataFrame) -> DataFrame:
    """Return all eligible records in the study's subfields, with paper columns, ``subfield_id`` and ``fetched_at``."""
    flattened = works.filter(is_eligible()).select(
        *paper_fields(), *flat_fields("subfield_id"), "fetched_at"
    )
    enriched = flattened.join(subfield_names(study_subfields(subfields)), "subfield_id")
    return enriched.select(*PAPER_COLUMNS, "subfield_id", "fetched_at")


def deduplicate_within_strata(records: DataFrame) -> DataFrame:
    """Deduplicate works within each stratum, keeping the earliest fetched record."""
    return first_per_key(records, [*STRATUM_KEYS, "id"], ["fetched_at"]).drop(
        "fetched_at"
    )


def paper_table(works: DataFrame, subfields: DataFrame) -> DataFrame:
    """Return one paper per eligible work with a title, keeping the first record by stratum and then fetch time."""
    titled = eligible_records(works, subfields).filter(has_title())
    return first_per_key(titled, ["id"], [*STRATUM_KEYS, "fetched_at"]).select(
        *PAPER_COLUMNS
    )


def get_latest_papers(
    works: DataFrame, subfields: DataFrame, condition: Column, columns: Sequence[str]
) -> DataFrame:
    """Return papers whose latest record meets ``condition`` and is in a study subfield, ignoring older records."""
    record_cols = [name for name in columns if name not in ("id", "subfield")]
    paper = when(condition, struct(*flat_fields(*record_cols, "subfield_id")))
    latest = get_latest_records(works, paper.alias("paper")).select("id", "paper.*")
    return latest.join(
        subfield_names(study_subfields(subfields)), "subfield_id"
    ).select(*columns)


def incoming_papers(works: DataFrame, subfields: DataFrame) -> DataFrame:
    """Return the works whose latest record qualifies for the published table."""
    is_publishable = is_eligible() & has_title() & col("cited_by_count").isNotNull()
    return get_latest_papers(works, subfields, is_publishable, PAPER_COLUMNS)


def articles_to_forecast(works: DataFrame, subfields: DataFrame) -> DataFrame:
    """Return the latest records of the field's English articles from any year, without reading citation counts."""
    non_citation_cols = [
        name for name in PAPER_COLUMNS if name not in ("cites_total", "cites_2yr")
    ]
    return get_latest_papers(works, subfields, is_english_article(), non_citation_cols)


def upsert_papers(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming papers into the existing ones by id, recording each row's outcome in ``action``."""
    values = struct(*(name for name in PAPER_COLUMNS if name != "id"))
    old, new = col("old"), col("new")
    action = (
        when(new.isNull(), "kept")
        .when(old.isNull(), "inserted")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    return (
        existing.select("id", values.alias("old"))
        .join(incoming.select("id", values.alias("new")), "id", "full")
        .select("id", coalesce(new, old).alias("paper"), action.alias("action"))
        .select("id", "paper.*", "action")
    )

"""DuckDB reference queries for the ingest jobs."""

from impactband.plans.common_sql import (
    LATEST_WORKS,
    PAPER_FIELDS,
    PARSED_RESPONSES,
    RESPONSE_WORKS,
    STUDY_SUBFIELDS,
    TWO_YEAR_CITATIONS,
    citations_after,
)

_ELIGIBLE_AND_TITLED = f"""
    JOIN {STUDY_SUBFIELDS} s ON s.id = w.primary_topic.subfield.id
    WHERE type = 'article' AND language = 'en' AND publication_year BETWEEN 2019 AND 2023
      AND referenced_works_count > 0 AND title <> ''
"""

WORKS_PER_YEAR = f"""
    SELECT study_year::INT AS year, count(id) AS n_works
    FROM range(2019, 2024) AS years(study_year)
    LEFT JOIN {LATEST_WORKS} w ON publication_year = study_year AND type = 'article' AND language = 'en'
                              AND ends_with(w.primary_topic.field.id, '/17')
    GROUP BY study_year
"""

LIST_SUBFIELDS = f"""
    SELECT id AS subfield_id, string_split(id, '/')[-1] AS code, display_name, works_count,
           (row_number() OVER (ORDER BY works_count DESC, id))::INT AS place,
           (SELECT count(*) FROM {LATEST_WORKS} w WHERE w.primary_topic.subfield.id = s.id) AS n_landed
    FROM {STUDY_SUBFIELDS} s
"""

FORWARD_WINDOW_CITATIONS = f"""
    SELECT id, publication_year AS year, {citations_after(1)} AS first_year, {citations_after(2)} AS second_year,
           {TWO_YEAR_CITATIONS} AS cites_2yr, coalesce(publication_year <= 2023, false) AS window_complete
    FROM {LATEST_WORKS}
"""

BUILD_PAPER_TABLE = f"""
    SELECT {PAPER_FIELDS} FROM raw_works w {_ELIGIBLE_AND_TITLED}
    QUALIFY row_number() OVER (PARTITION BY w.id ORDER BY publication_year, s.id, fetched_at) = 1
"""

_STRATUM_SIZES = f"""(
    SELECT publication_year AS year, subfield_id, count(*) AS n_rows,
           coalesce(sum(cited_by_count), 0)::BIGINT AS cites_total
    FROM (SELECT w.*, s.id AS subfield_id FROM raw_works w {_ELIGIBLE_AND_TITLED}
          QUALIFY row_number() OVER (PARTITION BY publication_year, s.id, w.id ORDER BY fetched_at) = 1)
    GROUP BY ALL
)"""

PULL_STRATA = f"SELECT *, 1 AS written_by FROM {_STRATUM_SIZES}"

RESUME_STRATUM_PULL = f"SELECT *, CASE WHEN year <= 2020 THEN 1 ELSE 2 END AS written_by FROM {_STRATUM_SIZES}"

INGEST_API_REPLIES = f"""
    SELECT reply_id, result_no, {PAPER_FIELDS}
    FROM {RESPONSE_WORKS} w LEFT JOIN subfields s ON s.id = subfield_id
    WHERE w.id IS NOT NULL AND title <> ''
"""

PULL_PROGRESS = f"""
    SELECT year, subfield_id, count(reply_id) AS n_replies, count(*) FILTER (attempt > 1) AS n_retries,
           count(DISTINCT page) AS n_pages,
           n_pages - count(DISTINCT page) FILTER (results IS NOT NULL) AS n_failed_pages,
           CASE WHEN n_replies = 0 THEN 'not_started' WHEN n_failed_pages > 0 THEN 'failed' ELSE 'done' END AS state
    FROM (SELECT unnest(range(2019, 2024))::INT AS year, id AS subfield_id FROM {STUDY_SUBFIELDS})
    LEFT JOIN {PARSED_RESPONSES} USING (year, subfield_id)
    GROUP BY year, subfield_id
"""

CHECK_STRATUM_PURITY = f"""
    SELECT subfield_id, coalesce(w.primary_topic.subfield.display_name, '(none)') AS found_subfield,
           coalesce(w.primary_topic.field.display_name, '(none)') AS found_field, count(*) AS n_results,
           coalesce(found_subfield = min(s.display_name), false) AS as_requested
    FROM {RESPONSE_WORKS} w LEFT JOIN subfields s ON s.id = subfield_id
    GROUP BY 1, 2, 3
"""

CONSOLIDATE_STRATA = """
    SELECT pull_name, id, file_name, title, year, subfield, topic, venue, n_references, cites_total, cites_2yr,
           count(*) OVER (PARTITION BY pull_name, id) AS n_copies
    FROM stratum_rows
    QUALIFY row_number() OVER (PARTITION BY pull_name, id ORDER BY file_name, row_no) = 1
"""

REFRESH_PAPER_TABLE = f"""
    WITH incoming AS (
        SELECT {PAPER_FIELDS} FROM {LATEST_WORKS} w {_ELIGIBLE_AND_TITLED} AND cited_by_count IS NOT NULL
    )
    SELECT *, CASE WHEN id NOT IN (SELECT id FROM papers) THEN 'inserted'
                   WHEN id IN (SELECT id FROM (FROM incoming INTERSECT FROM papers)) THEN 'unchanged'
                   ELSE 'updated' END AS action
    FROM incoming
    UNION ALL
    SELECT *, 'kept' FROM papers WHERE id NOT IN (SELECT id FROM incoming)
"""

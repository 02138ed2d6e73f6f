"""DuckDB SQL that computes the final state of each streaming job as a single batch over all rows."""

from impactband.plans.common_sql import (
    DISTINCT_PREDICTIONS,
    LATEST_WORKS,
    PAPER_FIELDS,
    RESPONSE_WORKS,
    TWO_YEAR_CITATIONS,
    band_of,
    label_counts,
)

STREAM_INGEST_REPLIES = f"""
    SELECT id, reply_id, * EXCLUDE (id, reply_id) FROM (
        SELECT reply_id, {PAPER_FIELDS}
        FROM {RESPONSE_WORKS} w LEFT JOIN subfields s ON s.id = subfield_id
        WHERE w.id IS NOT NULL AND title <> ''
        QUALIFY row_number() OVER (
            PARTITION BY w.id ORDER BY requested_year, subfield_id, page, reply_id, result_no
        ) = 1
    )
"""

STREAM_UPSERT_WORKS = f"""
    SELECT *, CASE WHEN cites_2yr >= 0 AND year <= 2023 THEN {band_of("cites_2yr")} END AS band
    FROM (SELECT id, fetched_at, publication_year AS year, primary_location.source.display_name AS venue,
                 cited_by_count AS cites_total, {TWO_YEAR_CITATIONS} AS cites_2yr
          FROM {LATEST_WORKS})
"""

STREAM_YEAR_MONITOR = """
    SELECT pull_name, year, count(*) AS n_rows, quantile_cont(cites_2yr, 0.5) AS median, avg(cites_2yr) AS mean,
           avg((cites_2yr = 0)::INT) AS zero_share, count(*) FILTER (cites_2yr > cites_total) AS n_impossible
    FROM stratum_rows GROUP BY pull_name, year
"""

STREAM_RUN_SCORES = f"""
    SELECT run_id, sum(support)::BIGINT AS n_test,
           (SELECT max(scored_at) FROM predictions WHERE predictions.run_id = labels.run_id) AS last_scored_at,
           sum(correct) / n_test AS accuracy, avg(f1) AS macro_f1, max(support) / n_test AS majority_share
    FROM {label_counts(DISTINCT_PREDICTIONS, "run_id")} AS labels GROUP BY run_id
"""

"""DuckDB reference queries for the data quality jobs."""


def _mean_rank(column: str, partition_key: str) -> str:
    tie_count = f"count(*) OVER (PARTITION BY {partition_key}, {column})"
    return f"rank() OVER (PARTITION BY {partition_key} ORDER BY {column}) + ({tie_count} - 1) / 2"


def _rho(rank_column: str) -> str:
    has_variance = (
        f"min({rank_column}) < max({rank_column}) AND min(year_rank) < max(year_rank)"
    )
    return f"CASE WHEN {has_variance} THEN corr({rank_column}, year_rank) ELSE 0 END"


_INVARIANT_CHECKS_SQL = f"""
    ranked AS (
        SELECT *, {_mean_rank("year", "pull_name")} AS year_rank,
               {_mean_rank("cites_2yr", "pull_name")} AS target_rank,
               {_mean_rank("cites_total", "pull_name")} AS total_rank
        FROM checked_rows
    ), figures AS (
        SELECT pull_name, count(*) AS n_rows, count(*) - count(DISTINCT id) AS duplicate_ids,
               count(*) FILTER (cites_2yr > cites_total) AS impossible_rows,
               count(*) - count(title) AS null_title, count(*) - count(venue) AS null_venue,
               avg((cites_2yr = 0)::INT) AS zero_fraction,
               CASE WHEN count(*) < 3 THEN NULL WHEN min(cites_2yr) = max(cites_2yr) THEN 0
                    ELSE skewness(cites_2yr) END AS skew,
               {_rho("target_rank")} AS year_rho, {_rho("total_rank")} AS total_rho,
               min(year) < 2019 OR max(year) > 2023 AS bad_years,
               min(cites_2yr) < 0 OR min(cites_total) < 0 AS negative_counts
        FROM ranked GROUP BY pull_name
    )
    SELECT * EXCLUDE (bad_years, negative_counts),
           concat_ws(',', if(duplicate_ids > 0, 'duplicate_ids', NULL), if(bad_years, 'bad_years', NULL),
                     if(negative_counts, 'negative_counts', NULL), if(impossible_rows > 0, 'impossible_rows', NULL),
                     if(abs(year_rho) > 0.10, 'year_trend', NULL)) AS problems,
           concat_ws(',', if(skew < 1, 'low_skew', NULL),
                     if(abs(year_rho) > 0.05 AND abs(year_rho) <= 0.10, 'mild_year_trend', NULL),
                     if(total_rho >= -0.02, 'total_not_falling', NULL)) AS warnings,
           problems = '' AS passed
    FROM figures
"""

VALIDATE_PULLS = f"WITH checked_rows AS (FROM stratum_rows), {_INVARIANT_CHECKS_SQL}"

VALIDATE_PAPERS = f"""
    SELECT * EXCLUDE (pull_name)
    FROM (WITH checked_rows AS (SELECT *, 'papers' AS pull_name FROM papers), {_INVARIANT_CHECKS_SQL})
"""

QUARANTINE_INVALID_ROWS = """
    SELECT pull_name, file_name, row_no, id,
           concat_ws(',', if(copy_no > 1, 'duplicate_id', NULL), if(year NOT BETWEEN 2019 AND 2023, 'bad_year', NULL),
                     if(cites_2yr < 0 OR cites_total < 0, 'negative_count', NULL),
                     if(cites_2yr > cites_total, 'impossible', NULL)) AS reasons
    FROM (SELECT *, row_number() OVER (PARTITION BY pull_name, id ORDER BY file_name, row_no) AS copy_no
          FROM stratum_rows)
    WHERE reasons <> ''
"""

YEAR_TREND_TEST = f"""
    WITH measures AS (
        SELECT 'cites_2yr' AS measure, year, cites_2yr AS citations FROM papers
        UNION ALL SELECT 'cites_total', year, cites_total FROM papers
    ), ranked AS (
        SELECT measure, {_mean_rank("year", "measure")} AS year_rank,
               {_mean_rank("citations", "measure")} AS citation_rank
        FROM measures
    )
    SELECT measure, count(year_rank) AS n_papers, {_rho("citation_rank")} AS rho,
           CASE WHEN measure = 'cites_total' THEN if(rho < -0.02, 'falling', 'not_falling')
                WHEN abs(rho) > 0.10 THEN 'trend' WHEN abs(rho) > 0.05 THEN 'mild_trend' ELSE 'flat' END AS verdict
    FROM (VALUES ('cites_2yr'), ('cites_total')) AS listed(measure) LEFT JOIN ranked USING (measure)
    GROUP BY measure
"""

CHECK_SPLIT_FILES = """
    WITH records AS (
        SELECT *, list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda raw: if(regexp_full_match(raw, '(?s)".*"'), replace(raw[2:-2], '""', '"'), raw)
        ) AS fields
        FROM split_lines
    ), headers AS (
        SELECT file_name, coalesce(any_value(fields) FILTER (line_no = 1), []) AS names FROM records GROUP BY file_name
    ), cells AS (
        SELECT file_name, line_no <> 1 AND line <> '' AS is_data,
               coalesce(array_to_string(
                   list_filter(['band', 'id', 'split'], lambda wanted: NOT list_contains(names, wanted)), ','
               ), '') AS missing_columns,
               coalesce(fields[list_position(names, 'split')], '') AS split,
               coalesce(fields[list_position(names, 'band')], '') AS band
        FROM records JOIN headers USING (file_name)
    ), files AS (
        SELECT file_name, count(*) FILTER (is_data) AS n_rows, missing_columns,
               coalesce(list(split) FILTER (is_data AND split NOT IN ('train', 'val', 'test')), []) AS splits,
               coalesce(list(band) FILTER (is_data AND band NOT IN ('0', '1', '2', '3')), []) AS bands
        FROM cells GROUP BY file_name, missing_columns
    )
    SELECT file_name, n_rows, missing_columns,
           if(missing_columns = '', len(splits), NULL) AS n_bad_splits,
           if(missing_columns = '', len(bands), NULL) AS n_bad_bands,
           if(missing_columns = '', list_sort(list_distinct(splits)), NULL) AS bad_splits,
           if(missing_columns = '', list_sort(list_distinct(bands)), NULL) AS bad_bands,
           missing_columns = '' AND len(splits) + len(bands) = 0 AS accepted
    FROM files
"""

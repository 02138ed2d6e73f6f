"""DuckDB reference queries for the exact profiling jobs."""

from impactband.schemas import PAPER_COLUMNS

PROFILE_COLUMNS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
               count(DISTINCT {name}) AS n_distinct FROM papers"""
    for name in PAPER_COLUMNS
)

PROFILE_TARGET = """
    SELECT count(*) AS n_papers, avg(cites_2yr) AS mean, stddev_samp(cites_2yr) AS std, min(cites_2yr) AS minimum,
           quantile_cont(cites_2yr, 0.25) AS p25, quantile_cont(cites_2yr, 0.5) AS p50,
           quantile_cont(cites_2yr, 0.75) AS p75, quantile_cont(cites_2yr, 0.9) AS p90,
           quantile_cont(cites_2yr, 0.99) AS p99, max(cites_2yr) AS maximum, avg((cites_2yr = 0)::INT) AS zero_share
    FROM papers
"""

TARGET_BY_YEAR = """
    SELECT year, count(*) AS n_papers, quantile_cont(cites_2yr, 0.5) AS median, avg(cites_2yr) AS mean,
           avg((cites_2yr = 0)::INT) AS zero_share
    FROM papers GROUP BY year
"""

TARGET_HISTOGRAMS = """
    WITH points AS (
        SELECT 'clipped' AS histogram, 50 AS n_bins, least(cites_2yr, 100)::DOUBLE AS x FROM papers WHERE cites_2yr >= 0
        UNION ALL SELECT 'log', 40, ln(1 + cites_2yr) FROM papers WHERE cites_2yr >= 0
    ), spans AS (
        SELECT histogram, n_bins, min(x) - if(min(x) = max(x), 0.5, 0) AS low,
               if(min(x) = max(x), 1, max(x) - min(x)) AS extent
        FROM points GROUP BY histogram, n_bins
    ), bins AS (
        SELECT *, low + extent * (bin_no / n_bins) AS lower_edge, low + extent * ((bin_no + 1) / n_bins) AS upper_edge
        FROM (SELECT *, unnest(range(n_bins))::INT AS bin_no FROM spans)
    )
    SELECT b.histogram, bin_no, lower_edge, upper_edge, count(x) AS n_papers
    FROM bins b LEFT JOIN points p
      ON p.histogram = b.histogram AND x + 1e-13 >= lower_edge AND (x + 1e-13 < upper_edge OR bin_no = b.n_bins - 1)
    GROUP BY ALL
"""

"""DuckDB SQL equivalents of the scoring jobs that do not use a model."""

from impactband.plans.common_sql import TRAINING_PAPERS

TOP_VENUES = f"""
    SELECT (row_number() OVER (ORDER BY count(*) DESC, venue))::INT AS place, venue, count(*) AS n_papers
    FROM {TRAINING_PAPERS} WHERE venue IS NOT NULL GROUP BY venue ORDER BY place LIMIT 10
"""

SCREEN_TITLE_REQUESTS = r"""
    SELECT DISTINCT request_id, requested_at, title, nullif(venue, 'Unknown venue') AS venue,
           coalesce(regexp_matches(title, '[^\p{Z}\t-\r\x{85}]'), false) AS accepted
    FROM title_requests
"""

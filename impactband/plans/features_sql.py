"""DuckDB reference queries for the feature jobs. Jobs that strip accents are omitted because DuckDB lacks NFKD."""

from impactband.plans.common_sql import LATEST_WORKS, TRAINING_PAPERS


def term_weights(occurrences_sql: str, min_df: int) -> str:
    """Build the CTEs that compute a ``vocabulary`` and TF-IDF ``weights`` from ``(id, term)`` occurrences."""
    return f"""
        counts AS (SELECT id, term, count(*)::INT AS tf FROM ({occurrences_sql}) GROUP BY id, term),
        vocabulary AS (
            SELECT term, 1 + ln((1 + (SELECT count(*) FROM {TRAINING_PAPERS})) / (1 + count(*))) AS idf
            FROM counts WHERE id IN (SELECT id FROM {TRAINING_PAPERS})
            GROUP BY term HAVING count(*) >= {min_df} ORDER BY sum(tf) DESC, term LIMIT 50000
        ),
        weights AS (
            SELECT id, term, tf, raw / sqrt(sum(raw * raw) OVER (PARTITION BY id)) AS weight
            FROM (SELECT *, (1 + ln(tf)) * idf AS raw FROM counts JOIN vocabulary USING (term))
        )
    """


_CHAR_OCCURRENCES = r"""
    SELECT id, substring(word, unnest(range(1, length(word) - size + 2)), size) AS term
    FROM (SELECT id, ' ' || bare || ' ' AS word, unnest([3, 4, 5]) AS size
          FROM (SELECT id, unnest(regexp_extract_all(lower(title), '[^\p{Z}\t-\r\x{85}]+')) AS bare FROM papers))
"""

TFIDF_CHAR = f"WITH {term_weights(_CHAR_OCCURRENCES, 5)} SELECT * FROM weights"


def _category_indices(column: str) -> str:
    category_expr = f"coalesce({column}, '__missing__')"
    return f"""(
        WITH counts AS (SELECT {category_expr} AS known, count(*) AS n FROM {TRAINING_PAPERS} GROUP BY 1),
        slots AS (SELECT known, row_number() OVER (ORDER BY known) - 1 AS own_slot FROM counts WHERE n >= 5),
        shape AS (SELECT count(*) FILTER (n >= 5) AS n_common, count(*) FILTER (n < 5) > 0 AS pooled FROM counts)
        SELECT id, '{column}' AS column_name, coalesce(known, if(pooled, '__rare__', NULL)) AS category,
               coalesce(own_slot, if(pooled, n_common, NULL))::INT AS slot, (n_common + pooled::INT)::INT AS width
        FROM shape, papers LEFT JOIN slots ON known = {category_expr}
    )"""


ENCODE_CATEGORIES = " UNION ALL ".join(
    map(_category_indices, ("subfield", "topic", "venue"))
)


def _standardised(column: str) -> str:
    stddev_expr = f"(SELECT if(min({column}) = max({column}), 1, stddev_pop({column})) FROM training)"
    return f"({column} - (SELECT avg({column}) FROM training)) / {stddev_expr}"


SCALE_NUMERICS = f"""
    WITH filled AS (
        SELECT origin, id, coalesce(year, (SELECT median(year) FROM {TRAINING_PAPERS})) AS years,
               ln(1 + greatest(coalesce(n_references, (SELECT median(n_references) FROM {TRAINING_PAPERS})), 0)) AS refs
        FROM (SELECT 'papers' AS origin, id, n_references, year FROM papers
              UNION ALL SELECT 'raw_works', id, referenced_works_count, publication_year FROM {LATEST_WORKS})
    ), training AS (
        SELECT * FROM filled WHERE origin = 'papers' AND id IN (SELECT id FROM {TRAINING_PAPERS})
    )
    SELECT origin, id, {_standardised("refs")} AS references_z, {_standardised("years")} AS year_z
    FROM filled WHERE EXISTS (FROM training)
"""

_CHECKED_VECTORS = """(
    SELECT *, len(vec) = 384 AND len(list_filter(vec, lambda x: isfinite(x))) = 384 AS sound FROM title_vectors
)"""

STORE_TITLE_VECTORS = f"""
    SELECT count(*) AS n_vectors, count(*) FILTER (NOT sound) AS n_malformed,
           count(*) FILTER (
               sound AND abs(sqrt(list_sum(list_transform(vec, lambda x: x::DOUBLE * x))) - 1) > 0.001
           ) AS n_not_unit,
           count(*) FILTER (id NOT IN (SELECT id FROM papers)) AS n_orphans,
           (SELECT count(*) FROM papers WHERE id NOT IN (SELECT id FROM title_vectors)) AS n_uncovered,
           n_vectors > 0 AND n_malformed = 0 AS usable
    FROM {_CHECKED_VECTORS}
"""

LOOKUP_TITLE_VECTORS = f"""
    SELECT id, cached.vec IS NOT NULL AS found, coalesce(cached.vec, list_resize([]::FLOAT[], 384, 0)) AS vec
    FROM papers LEFT JOIN (FROM {_CHECKED_VECTORS} WHERE sound) AS cached USING (id)
"""

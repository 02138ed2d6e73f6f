"""DuckDB SQL reference queries for the banding jobs."""

from impactband.plans.common_sql import LABELS, band_of

_NO_NEGATIVE_TARGET = "(SELECT min(cites_2yr) >= 0 FROM papers)"


def _quantiles_sql(papers: str, n_bins: int) -> str:
    """Build SQL for the list of quantiles that split the target of ``papers`` into equal-frequency bins."""
    position = "part * (len(targets) - 1)"
    lower, upper = (
        f"targets[least({position} // {n_bins} + {offset}, len(targets))]"
        for offset in (1, 2)
    )
    return f"""(
        SELECT list_transform(
            range(1, {n_bins}), lambda part: {lower} + ({upper} - {lower}) * ({position} % {n_bins} / {n_bins})
        )
        FROM (SELECT list(cites_2yr ORDER BY cites_2yr) AS targets FROM {papers})
    )"""


def _bands_sql(cuts: str, n_bands: int) -> str:
    """Build a subquery with one row per band defined by the distinct ``cuts``."""
    return f"""(
        SELECT band, edges[band + 1] AS upper_edge,
               (SELECT count(*) FROM papers
                WHERE cites_2yr > coalesce(edges[band], -1) AND cites_2yr <= coalesce(edges[band + 1], cites_2yr)
               ) AS n_papers,
               len(edges) + 1 < {n_bands} AS collapsed
        FROM (SELECT edges, unnest(range(len(edges) + 1))::INT AS band
              FROM (SELECT list_sort(list_distinct({cuts})) AS edges))
        WHERE {_NO_NEGATIVE_TARGET}
    )"""


_CITED_THIRDS = _quantiles_sql("papers WHERE cites_2yr > 0", 3)
_ENOUGH_CITED = "(SELECT count(*) >= 30 FROM papers WHERE cites_2yr > 0)"
_BAND_FIGURES = (
    "upper_edge, n_papers, n_papers / (SELECT count(*) FROM papers) AS share, collapsed"
)

COMPARE_BAND_SCHEMES = """
    WITH schemes(scheme, lowest) AS (
        VALUES ('0|1-4|5+', [0, 1, 5]), ('0|1-2|3-7|8+', [0, 1, 3, 8]), ('0|1-3|4-9|10+', [0, 1, 4, 10])
    )
    SELECT scheme, scope, band,
           count(*) FILTER (cites_2yr >= lowest[band + 1] AND coalesce(cites_2yr < lowest[band + 2], true)) AS n_papers,
           n_papers / count(*) AS share
    FROM (SELECT *, unnest(range(len(lowest)))::INT AS band FROM schemes),
         (SELECT cites_2yr, unnest(['all', year::VARCHAR]) AS scope FROM papers WHERE cites_2yr >= 0)
    GROUP BY scheme, scope, band
"""

ASSIGN_FIXED_BANDS = f"""
    SELECT *, {LABELS}[band + 1] AS label, count(*) OVER (PARTITION BY band) / count(*) OVER () AS band_share
    FROM (SELECT id, cites_2yr, {band_of("cites_2yr")} AS band FROM papers WHERE {_NO_NEGATIVE_TARGET})
"""

FIT_ZERO_PLUS_QUANTILE_BANDS = f"""
    SELECT band, if(collapsed AND band = 2, 'High', {LABELS}[band + 1]) AS label, {_BAND_FIGURES}
    FROM {_bands_sql(f"list_concat([0], {_CITED_THIRDS})", 4)} WHERE {_ENOUGH_CITED}
"""

FIT_QUANTILE_BANDS = " UNION ALL ".join(
    f"SELECT {n} AS n_bands, band, 'Q' || (band + 1) AS label, {_BAND_FIGURES} FROM {_bands_sql(_quantiles_sql('papers', n), n)}"
    for n in (4, 8)
)

APPLY_FITTED_BANDS = f"""
    SELECT pull_name, file_name, row_no, cites_2yr,
           {LABELS}[{band_of("cites_2yr", "cuts[1]", "cuts[2]")} + 1] AS fitted_label,
           {LABELS}[{band_of("cites_2yr")} + 1] AS fixed_label, fitted_label <> fixed_label AS differs
    FROM (SELECT *, {_CITED_THIRDS} AS cuts FROM stratum_rows) WHERE {_ENOUGH_CITED}
"""

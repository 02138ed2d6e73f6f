"""DuckDB SQL equivalents of the split jobs that do not use random sampling."""

from impactband.plans.common_sql import LABELS, TRAINING_PAPERS, band_of

LOAD_DATASET = f"""
    SELECT papers.*, band, {LABELS}[band + 1] AS label, split
    FROM papers JOIN frozen_split USING (id)
    WHERE (SELECT bool_and(split IN ('train', 'val', 'test') AND band BETWEEN 0 AND 3) FROM frozen_split)
"""

SPLIT_BAND_BALANCE = """
    SELECT split, bands.band, count(*) FILTER (frozen_split.band = bands.band) AS n_rows, count(*) AS split_rows,
           n_rows / split_rows AS share, min(band_rows) / (SELECT count(*) FROM frozen_split) AS overall_share
    FROM frozen_split, (SELECT band, count(*) AS band_rows FROM frozen_split GROUP BY band) AS bands
    GROUP BY split, bands.band
"""

BAND_AGREEMENT = f"""
    WITH pairs AS (
        SELECT band AS frozen_band, {band_of("cites_2yr")} AS current_band
        FROM papers JOIN frozen_split USING (id) WHERE cites_2yr >= 0
    )
    SELECT frozen_band, current_band, count(*) AS n_papers,
           (SELECT avg((frozen_band = current_band)::INT) FROM pairs) AS agreement
    FROM pairs GROUP BY frozen_band, current_band
"""

BALANCED_CLASS_WEIGHTS = f"""
    SELECT id, band, count(*) OVER (PARTITION BY band) AS band_size,
           count(*) OVER () / (count(DISTINCT band) OVER () * count(*) OVER (PARTITION BY band)) AS weight
    FROM {TRAINING_PAPERS}
"""

"""DuckDB reference query for multinomial naive Bayes, the only model with a closed form in SQL."""

from impactband.plans.common_sql import LABELLED_PAPERS, LABELS, TRAINING_PAPERS
from impactband.plans.features_sql import term_weights

_WORD_OCCURRENCES = r"""
    SELECT id, unnest(list_concat(
        words, list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1])
    )) AS term
    FROM (SELECT id, regexp_extract_all(lower(title), '[\p{L}\p{N}_]{2,}') AS words FROM papers)
"""

PREDICT_MULTINOMIAL_NB = f"""
    WITH {term_weights(_WORD_OCCURRENCES, 3)},
    sums AS (SELECT band, term, sum(weight) AS total FROM weights JOIN {TRAINING_PAPERS} USING (id) GROUP BY ALL),
    bands AS (
        SELECT band, ln(count(*)) AS log_size,
               (SELECT coalesce(sum(total), 0) FROM sums WHERE sums.band = training.band)
                   + 0.5 * (SELECT count(*) FROM vocabulary) AS mass
        FROM {TRAINING_PAPERS} AS training GROUP BY band
    ),
    scores AS (
        SELECT paper.id, paper.band AS true_band, bands.band,
               min(log_size) + coalesce(sum(weight * ln((coalesce(total, 0) + 0.5) / mass)), 0) AS score
        FROM {LABELLED_PAPERS} AS paper JOIN bands ON paper.split = 'val'
        LEFT JOIN weights ON weights.id = paper.id
        LEFT JOIN sums ON sums.band = bands.band AND sums.term = weights.term
        GROUP BY 1, 2, 3
    )
    SELECT id, {LABELS}[true_band + 1] AS y_true, {LABELS}[first(band ORDER BY score DESC, band) + 1] AS y_pred,
           sum(if(band = 0, odds, 0)) / sum(odds) AS p_uncited, sum(if(band = 1, odds, 0)) / sum(odds) AS p_low,
           sum(if(band = 2, odds, 0)) / sum(odds) AS p_medium, sum(if(band = 3, odds, 0)) / sum(odds) AS p_high
    FROM (SELECT *, exp(score - max(score) OVER (PARTITION BY id)) AS odds FROM scores)
    GROUP BY id, true_band
"""

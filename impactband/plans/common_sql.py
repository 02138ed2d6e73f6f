"""SQL fragments shared by the ``*_sql`` modules.

Those modules provide a reference query for each job, in plain DuckDB SQL over views named after the input tables.
The queries favour readability over performance, and the tests validate the Spark jobs' output against them.
"""

LABELS = "['Uncited', 'Low', 'Medium', 'High']"

BAND_NAMES = f"(SELECT band::INT AS band, {LABELS}[band + 1] AS label FROM range(4) AS bands(band))"

STUDY_SUBFIELDS = "(SELECT * FROM subfields WHERE ends_with(field_id, '/17'))"

LATEST_WORKS = "(SELECT * FROM raw_works QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)"

LABELLED_PAPERS = (
    "(SELECT * FROM papers JOIN frozen_split USING (id) WHERE band BETWEEN 0 AND 3)"
)

TRAINING_PAPERS = f"(SELECT * FROM {LABELLED_PAPERS} WHERE split = 'train')"

DISTINCT_PREDICTIONS = "(SELECT DISTINCT * FROM predictions)"

_RESULTS_SCHEMA = """[{
    "id": "VARCHAR", "title": "VARCHAR", "publication_year": "INTEGER",
    "primary_topic": {
        "display_name": "VARCHAR", "subfield": {"display_name": "VARCHAR"}, "field": {"display_name": "VARCHAR"}
    },
    "primary_location": {"source": {"display_name": "VARCHAR"}},
    "referenced_works_count": "BIGINT", "cited_by_count": "BIGINT",
    "counts_by_year": [{"year": "INTEGER", "cited_by_count": "BIGINT"}]
}]"""

PARSED_RESPONSES = f"""(
    SELECT *, CASE WHEN json_type(document, '$.results') = 'ARRAY'
                   THEN from_json(json_extract(document, '$.results'), '{_RESULTS_SCHEMA}') END AS results
    FROM (SELECT DISTINCT *, CASE WHEN status = 200 AND json_valid(body) THEN body END AS document FROM api_replies)
)"""

RESPONSE_WORKS = f"""(
    SELECT reply_id, requested_year, subfield_id, page, result_no, work.*
    FROM (SELECT reply_id, year AS requested_year, subfield_id, page,
                 unnest(results) AS work, (generate_subscripts(results, 1) - 1)::INT AS result_no
          FROM {PARSED_RESPONSES})
)"""


def citations_after(years: int) -> str:
    """Build SQL for a record's citation count in the year ``publication_year + years``, defaulting to 0."""
    entries = f"list_filter(counts_by_year, lambda entry: entry.year = publication_year + {years})"
    return f"coalesce(({entries}[-1]).cited_by_count, 0)"


TWO_YEAR_CITATIONS = f"({citations_after(1)} + {citations_after(2)})"

# Select list for the nine paper columns. Expects a work aliased ``w`` joined to its subfield aliased ``s``.
PAPER_FIELDS = f"""w.id, title, publication_year AS year, s.display_name AS subfield,
    primary_topic.display_name AS topic, primary_location.source.display_name AS venue,
    referenced_works_count AS n_references, cited_by_count AS cites_total, {TWO_YEAR_CITATIONS} AS cites_2yr"""


def band_of(value: str, low_max: str = "2", medium_max: str = "7") -> str:
    """Build SQL that maps a count to its band, given the inclusive upper bounds of the two middle bands."""
    return f"(CASE WHEN {value} <= 0 THEN 0 WHEN {value} <= {low_max} THEN 1 WHEN {value} <= {medium_max} THEN 2 ELSE 3 END)"


def label_counts(predictions: str, keys: str) -> str:
    """Build a subquery with the support, true positive count and F1 for each group and observed label."""
    return f"""(
        SELECT {keys}, label, count(*) FILTER (y_true = label) AS support,
               count(*) FILTER (y_true = y_pred) AS correct,
               2 * correct / (support + count(*) FILTER (y_pred = label)) AS f1
        FROM (SELECT *, unnest(list_distinct([y_true, y_pred])) AS label FROM {predictions})
        GROUP BY {keys}, label
    )"""

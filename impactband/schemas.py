"""Explicit schemas for the input tables. No job uses schema inference."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE, _TIME = DoubleType(), TimestampType()


def _build_schema(*bases: StructType, **fields: DataType) -> StructType:
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


_NAMED_ENTITY = _build_schema(id=_TEXT, display_name=_TEXT)

WORK = _build_schema(
    id=_TEXT,
    title=_TEXT,
    publication_year=_INT,
    primary_topic=_build_schema(
        display_name=_TEXT, subfield=_NAMED_ENTITY, field=_NAMED_ENTITY
    ),
    primary_location=_build_schema(source=_build_schema(display_name=_TEXT)),
    referenced_works_count=_LONG,
    cited_by_count=_LONG,
    counts_by_year=ArrayType(_build_schema(year=_INT, cited_by_count=_LONG)),
)

RAW_WORKS = _build_schema(WORK, type=_TEXT, language=_TEXT, fetched_at=_TIME)

API_REPLIES = _build_schema(
    reply_id=_LONG,
    year=_INT,
    subfield_id=_TEXT,
    page=_LONG,
    attempt=_INT,
    status=_INT,
    fetched_at=_TIME,
    body=_TEXT,
)

SUBFIELDS = _build_schema(
    id=_TEXT, display_name=_TEXT, field_id=_TEXT, field_name=_TEXT, works_count=_LONG
)

PAPERS = _build_schema(
    id=_TEXT,
    title=_TEXT,
    year=_INT,
    subfield=_TEXT,
    topic=_TEXT,
    venue=_TEXT,
    n_references=_LONG,
    cites_total=_LONG,
    cites_2yr=_LONG,
)
PAPER_COLUMNS = tuple(PAPERS.names)

STRATUM_ROWS = _build_schema(PAPERS, pull_name=_TEXT, file_name=_TEXT, row_no=_LONG)

FROZEN_SPLIT = _build_schema(id=_TEXT, band=_INT, split=_TEXT)

SPLIT_LINES = _build_schema(file_name=_TEXT, line_no=_LONG, line=_TEXT)

TITLE_VECTORS = _build_schema(id=_TEXT, vec=ArrayType(FloatType()))

TITLE_REQUESTS = _build_schema(
    request_id=_LONG, requested_at=_TIME, title=_TEXT, venue=_TEXT
)

MODEL_RUNS = _build_schema(
    run_id=_LONG, model=_TEXT, feature_set=_TEXT, eval_split=_TEXT, notes=_TEXT
)

PREDICTIONS = _build_schema(
    run_id=_LONG, id=_TEXT, fold=_INT, y_true=_TEXT, y_pred=_TEXT, scored_at=_TIME
)

RUN_RESULT = _build_schema(
    model=_TEXT,
    feature_set=_TEXT,
    eval_split=_TEXT,
    accuracy=_DOUBLE,
    macro_f1=_DOUBLE,
    weighted_f1=_DOUBLE,
    balanced_accuracy=_DOUBLE,
    baseline_accuracy=_DOUBLE,
    baseline_macro_f1=_DOUBLE,
    accuracy_lift=_DOUBLE,
    macro_f1_lift=_DOUBLE,
    random_accuracy=_DOUBLE,
    n_test=_LONG,
    n_classes=_INT,
    f1_uncited=_DOUBLE,
    f1_low=_DOUBLE,
    f1_medium=_DOUBLE,
    f1_high=_DOUBLE,
    notes=_TEXT,
)

RUN_LOG = _build_schema(
    _build_schema(entry_id=_LONG, log_name=_TEXT), RUN_RESULT, logged_at=_TIME
)

WORKING_LOG = _build_schema(
    _build_schema(append_no=_INT, origin=_TEXT, ref_id=_LONG),
    RUN_RESULT,
    logged_at=_TIME,
)

TABLES = {
    "raw_works": RAW_WORKS,
    "subfields": SUBFIELDS,
    "api_replies": API_REPLIES,
    "stratum_rows": STRATUM_ROWS,
    "papers": PAPERS,
    "frozen_split": FROZEN_SPLIT,
    "split_lines": SPLIT_LINES,
    "title_vectors": TITLE_VECTORS,
    "title_requests": TITLE_REQUESTS,
    "model_runs": MODEL_RUNS,
    "predictions": PREDICTIONS,
    "run_log": RUN_LOG,
}

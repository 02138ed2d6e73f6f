"""Check each job against its reference SQL, if it has any, on sample and edge-case tables."""

import importlib
import importlib.util
from itertools import cycle

import pytest

from impactband.cli import discover_jobs
from tests import made_up
from tests.helpers import assert_matches_sql, write_tables

JOBS = discover_jobs()

# Jobs that must also handle tables that violate the study's validation rules.
TOLERANT_JOBS = [
    "validate_papers",
    "target_by_year",
    "compare_band_schemes",
    "apply_fitted_bands",
    "split_band_balance",
    "band_agreement",
    "balanced_class_weights",
    "scale_numerics",
    "evaluate_runs",
    "align_predictions",
]


def get_sql_statement(job_name: str) -> str | None:
    module = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), job_name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


CASES = [
    (name, dir_fixture)
    for name in JOBS
    if get_sql_statement(name)
    for dir_fixture in ("odd_dir", "sample_dir")
]
CASES += [(name, "broken_dir") for name in TOLERANT_JOBS]


@pytest.fixture(scope="module")
def broken_dir(tmp_path_factory):
    """Write the edge-case tables with unknown splits and bands, negative targets and out-of-range years."""
    tables = made_up.make_edge_case_tables()
    for row, overrides in zip(
        tables["frozen_split"][::5],
        cycle([{"band": -1}, {"band": 9}, {"split": "Train"}]),
    ):
        row.update(overrides)
    for row, overrides in zip(
        tables["papers"][::7], cycle([{"cites_2yr": -4}, {"year": 1999}])
    ):
        row.update(overrides)
    tables["papers"].append(made_up.paper("alone in its year", -1, year=2030))
    return write_tables(tmp_path_factory.mktemp("broken"), **tables)


@pytest.fixture(scope="module")
def comparisons(spark, request, pool):
    """Submit a comparison for each selected test case and return the futures, keyed by case."""

    def compare(job_name: str, data_dir: str) -> None:
        assert_matches_sql(
            JOBS[job_name](spark, data_dir), get_sql_statement(job_name), data_dir
        )

    selected = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    return {
        (name, dir_fixture): pool.submit(
            compare, name, request.getfixturevalue(dir_fixture)
        )
        for name, dir_fixture in selected
    }


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_matches_reference_sql(comparisons, case):
    comparisons[case].result()

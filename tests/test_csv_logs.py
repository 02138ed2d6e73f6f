"""Test round-tripping run logs through CSV and importing manually maintained files."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from impactband.errors import InvalidData
from impactband.plans.evaluation import import_csv_run_logs, run_leaderboard
from impactband.sources.csv_logs import MAX_COLUMNS, read_csv_logs, write_csv_logs
from impactband.sources.tables import read_table
from tests import made_up
from tests.helpers import collect_by_key, latest_version_dir

# Synthetic text fragments and log names that exercise CSV and path escaping.
CSV_FRAGMENTS = [
    ",",
    '"',
    '""',
    "\\",
    '\\"',
    "\n",
    "\r",
    "\r\n",
    " ",
    "\t",
    "#",
    "\0",
    "null",
    "a",
    "é",
    "🧪",
]
CSV_FRAGMENTS += ["\N{ZERO WIDTH NO-BREAK SPACE}", "\N{LINE SEPARATOR}"]
LOG_NAMES = ["main", "Main", "", " a+b ", "_x/../%41=*", "Ü.csv", "log=main"]


@pytest.fixture
def unusual_session(spark):
    """Return a non-UTC session with partition coalescing disabled, so that a small log spans multiple files."""
    settings = {
        "spark.sql.session.timeZone": "Asia/Tokyo",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def test_multi_file_logs_round_trip(unusual_session, tables, out_dir):
    rng = random.Random(7)
    entries = [
        made_up.make_log_entry(
            entry_id,
            log_name=rng.choice(["main", rng.choice(LOG_NAMES)]),
            **{
                name: "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(5)))
                for name in ("model", "eval_split", "notes")
            },
            accuracy=rng.choice([made_up.NAN, made_up.INFINITY, -1e-7, rng.random()]),
            n_test=2**62 + entry_id,
            logged_at=made_up.START + timedelta(seconds=rng.uniform(-2e9, 1e6)),
        )
        for entry_id in rng.sample(range(-500, 9000), 3000)
    ]
    write_csv_logs(
        read_table(unusual_session, tables(run_log=entries), "run_log"),
        f"{out_dir}/odd name",
    )
    actual = collect_by_key(
        read_csv_logs(unusual_session, f"{out_dir}/odd name", LOG_NAMES),
        "log_name",
        "position",
    )

    assert (
        len(actual) == len({row["entry_id"] for row in actual.values()}) == len(entries)
    )
    for name in LOG_NAMES:
        log_entries = sorted(
            (entry for entry in entries if entry["log_name"] == name),
            key=lambda entry: entry["entry_id"],
        )
        for position, entry in enumerate(log_entries, 1):
            expected = {
                column: None if value == "" or value != value else value
                for column, value in entry.items()
            }
            expected |= {
                "log_name": name,
                "logged_at": entry["logged_at"].replace(microsecond=0),
            }
            del expected["entry_id"]
            assert {
                column: actual[name, position][column] for column in expected
            } == expected

    contents = [
        file.read_bytes()
        for file in latest_version_dir(f"{out_dir}/odd name").glob("log=main.csv/*.csv")
    ]
    assert len(contents) > 1 and all(
        content.startswith(b"model,feature_set,") for content in contents
    )
    assert all(
        content.count(b",f1_Uncited,f1_Low,f1_Medium,f1_High,notes,timestamp\n") == 1
        for content in contents
    )


def test_manual_logs_are_parsed_by_header_and_used_in_reports(spark, tmp_path, out_dir):
    files = {
        "main.csv": "macro_f1,by,model,timestamp\r\n0.3,me,first,2026-03-02T10:15:00\r\n\r\n0.5,,second,\r\n",
        "trees/part9.csv": "model,f1_High\nearlier,0.25\n",
        "trees/part10.csv": 'notes,model,macro_f1\n"two\nlines",later,n/a\n',
        "unused.csv": "model\n",
    }
    for name, content in files.items():
        (tmp_path / "logs" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "logs" / name).write_bytes(content.encode())

    actual = collect_by_key(
        import_csv_run_logs(spark, f"{tmp_path}/logs/", out_dir, ["unused"]),
        "log_name",
        "position",
    )
    assert {
        key: (row["model"], row["macro_f1"], row["f1_high"], row["notes"])
        for key, row in actual.items()
    } == {
        ("main", 1): ("first", 0.3, None, None),
        ("main", 2): ("second", 0.5, None, None),
        ("trees", 1): ("earlier", None, 0.25, None),
        ("trees", 2): ("later", None, None, "two\nlines"),
    }
    assert actual["main", 1]["logged_at"] == datetime(
        2026, 3, 2, 10, 15, tzinfo=timezone.utc
    )
    assert (
        collect_by_key(run_leaderboard(spark, out_dir), "log_name", "place")["main", 1][
            "model"
        ]
        == "second"
    )


def test_rejects_missing_logs_and_non_log_files(spark, tmp_path):
    (tmp_path / "wide.csv").write_text(",".join(["other"] * MAX_COLUMNS + ["model"]))
    with pytest.raises(FileNotFoundError, match="does not exist"):
        read_csv_logs(spark, f"{tmp_path}/nowhere")
    with pytest.raises(FileNotFoundError, match="no CSV log called 'Wide'"):
        read_csv_logs(spark, str(tmp_path), ["wide", "Wide"])
    with pytest.raises(InvalidData, match="wide.csv is no run log"):
        read_csv_logs(spark, str(tmp_path))


def test_empty_table_produces_no_logs(spark, tables, out_dir):
    write_csv_logs(read_table(spark, tables(run_log=[]), "run_log"), out_dir)
    assert read_csv_logs(spark, out_dir).isEmpty()

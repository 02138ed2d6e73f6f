"""Factories for test input rows. All ids, titles, venues and API responses are synthetic."""

import json
import random
from datetime import datetime, timedelta, timezone

from impactband.settings import BAND_LABELS

START = datetime(2026, 3, 2, tzinfo=timezone.utc)
NAN, INFINITY = float("nan"), float("inf")

SUBFIELDS = [
    {
        "id": "s/1701",
        "display_name": "Alpha",
        "field_id": "f/17",
        "field_name": "Study",
        "works_count": 50,
    },
    {
        "id": "s/1702",
        "display_name": "Beta",
        "field_id": "f/17",
        "field_name": "Study",
        "works_count": 50,
    },
    {
        "id": "1703",
        "display_name": "Unused",
        "field_id": "f/17",
        "field_name": "Study",
        "works_count": 70,
    },
    {
        "id": "s/11701",
        "display_name": "Outside",
        "field_id": "f/117",
        "field_name": "Other",
        "works_count": 90,
    },
]

EDGE_CASE_TITLES = [
    None,
    "",
    " \t\n",
    " 　",
    "?!",
    "a b c",
    "Café CAFÉ cafe naïve",
    "ﬁne x² ３D snake_case",
    "\U0001f9ea\U0001f9ea lab\U0001f9ea \U00020000\U00020001",
    'He said, "graph\r\ngraph" <i>graph</i>',
    "Сети и графы 深度学习",
    "graph learning " * 300 + "closing words",
]
EDGE_CASE_VENUES = [
    None,
    "",
    "Unknown",
    "Unknown venue",
    "Journal A",
    "Journal A ",
    "journal a",
    "Zeitschrift Ü",
]

BAND_WORDS = [
    ["note", "remark", "erratum", "minor"],
    ["case", "report", "local", "pilot"],
    ["method", "robust", "analysis", "scalable"],
    ["overview", "benchmark", "deep", "foundation"],
]
COMMON_WORDS = ["graph", "learning", "of", "for", "systems", "networks", "data", "the"]
BAND_TARGETS = [[0], [1, 2], [3, 5, 7], [8, 34, 100, 1224]]


def paper(id: str, cites_2yr: int = 0, **changes) -> dict:
    defaults = {
        "title": "graph learning",
        "year": 2020,
        "subfield": "Alpha",
        "topic": "Graphs",
        "venue": "Journal A",
    }
    return {
        "id": id,
        **defaults,
        "n_references": 10,
        "cites_total": max(cites_2yr, 0),
        "cites_2yr": cites_2yr,
        **changes,
    }


def make_papers_with_targets(targets, **changes) -> list[dict]:
    return [paper(f"W{i}", target, **changes) for i, target in enumerate(targets)]


def work(
    id: str,
    minute: int = 0,
    subfield: str = "s/1701",
    counts=((2021, 2), (2022, 3)),
    **changes,
) -> dict:
    """Build a raw catalogue record; ``counts`` holds (year, citation count) pairs."""
    subfield_row = next(row for row in SUBFIELDS if row["id"] == subfield)
    return {
        "id": id,
        "title": f"Title of {id}",
        "publication_year": 2020,
        "type": "article",
        "language": "en",
        "primary_topic": {
            "display_name": "Graphs",
            "subfield": {"id": subfield, "display_name": subfield_row["display_name"]},
            "field": {
                "id": subfield_row["field_id"],
                "display_name": subfield_row["field_name"],
            },
        },
        "primary_location": {"source": {"display_name": "Journal A"}},
        "referenced_works_count": 10,
        "cited_by_count": 9,
        "counts_by_year": [
            {"year": year, "cited_by_count": count} for year, count in counts
        ],
        "fetched_at": START + timedelta(minutes=minute),
        **changes,
    }


def page(*works) -> str:
    return json.dumps({"meta": {}, "results": list(works)}, default=str)


def make_reply(reply_id: int, body: str | None, **changes) -> dict:
    defaults = {
        "year": 2020,
        "subfield_id": "s/1701",
        "page": reply_id,
        "attempt": 1,
        "status": 200,
    }
    return {
        "reply_id": reply_id,
        **defaults,
        "fetched_at": START,
        "body": body,
        **changes,
    }


def make_prediction_rows(
    run_id: int, true_labels, predicted_labels, **changes
) -> list[dict]:
    return [
        {
            "run_id": run_id,
            "id": f"W{i}",
            "y_true": y_true,
            "y_pred": y_pred,
            "scored_at": START,
            **changes,
        }
        for i, (y_true, y_pred) in enumerate(
            zip(true_labels, predicted_labels, strict=True)
        )
    ]


def make_request(request_id: int, title: str | None, venue: str | None = None) -> dict:
    requested_at = START + timedelta(seconds=request_id)
    return {
        "request_id": request_id,
        "requested_at": requested_at,
        "title": title,
        "venue": venue,
    }


def make_log_entry(entry_id: int, **changes) -> dict:
    metrics = (
        "accuracy",
        "macro_f1",
        "weighted_f1",
        "balanced_accuracy",
        "accuracy_lift",
        "macro_f1_lift",
    )
    defaults = {
        "log_name": "main",
        "model": "LogReg",
        "n_test": 10,
        "n_classes": 4,
        "logged_at": START,
    }
    baselines = {
        "baseline_accuracy": 0.3,
        "baseline_macro_f1": 0.1,
        "random_accuracy": 0.25,
    }
    return {
        "entry_id": entry_id,
        **defaults,
        **dict.fromkeys(metrics, 0.4),
        **baselines,
        **changes,
    }


def _make_labelled_papers(rng: random.Random) -> tuple[list[dict], list[dict]]:
    """Return papers whose title words, venue and reference count correlate with the band, plus their split assignments."""
    papers = []
    split = [{"id": "no paper", "band": 0, "split": "train"}]
    for i in range(400):
        band = rng.choices(range(4), [4, 3, 2, 2])[0]
        words = rng.sample(BAND_WORDS[band], 2) + rng.sample(
            COMMON_WORDS + rng.choice(BAND_WORDS), 3
        )
        row = paper(
            f"W{i}",
            rng.choice(BAND_TARGETS[band]),
            title=(
                EDGE_CASE_TITLES[i // 4 % len(EDGE_CASE_TITLES)]
                if i % 4 == 0
                else " ".join(words).title()
            ),
            year=2019 + i % 5,
            subfield=rng.choice(["Alpha", "Beta"]),
            topic=rng.choice([None, "Graphs", "Logic", f"Topic {i}"]),
            venue=rng.choice(
                [
                    rng.choice(EDGE_CASE_VENUES),
                    f"Tier {band}",
                    f"Tier {band}",
                    f"Workshop {i // 3}",
                ]
            ),
            n_references=rng.choice(
                [0, -1, 10 * band + rng.randrange(20), 10 * band + rng.randrange(20)]
            ),
        )
        papers.append(row)
        if i % 41:
            split.append(
                {
                    "id": row["id"],
                    "band": band,
                    "split": rng.choices(["train", "val", "test"], [4, 1, 1])[0],
                }
            )
    papers.append(paper("stale band", 50, subfield="Unseen"))
    split.append({"id": "stale band", "band": 1, "split": "test"})
    return papers, split


def _make_edge_case_work(rng: random.Random, id: str, minute: int) -> dict:
    edge_cases = [
        {"title": rng.choice(EDGE_CASE_TITLES)},
        {"publication_year": rng.choice([None, 2018, 2024])},
        {"type": "Article"},
        {"language": None},
        {"primary_topic": rng.choice([None, {"subfield": None}])},
        {
            "primary_location": rng.choice(
                [None, {"source": None}, {"source": {"display_name": ""}}]
            )
        },
        {"referenced_works_count": rng.choice([None, 0, -2])},
        {"cited_by_count": None},
        {"counts_by_year": rng.choice([None, [None]])},
    ]
    years = rng.choices([None, 2020, 2021, 2022], k=rng.randrange(6))
    counts = [(year, rng.choice([None, -1, 1, 4, 9])) for year in years]
    changes = {"publication_year": rng.choice([2019, 2020, 2021])} | (
        rng.choice(edge_cases) if minute % 2 else {}
    )
    return work(
        id,
        minute,
        rng.choice(["s/1701", "s/1701", "s/1702", "s/11701"]),
        counts,
        **changes,
    )


def _make_edge_case_replies(rng: random.Random) -> list[dict]:
    valid_body = page(work("R0"), work("R1"))
    # Deliberately corrupted or empty bodies.
    bodies = [
        None,
        "",
        "<html>busy</html>",
        valid_body[:-1],
        valid_body[:300],
        valid_body + " tail",
        valid_body + valid_body,
        f"[{valid_body}]",
    ]
    bodies += [
        '{"meta": {}}',
        '{"results": null}',
        '{"results": {}}',
        "{'results': []}",
        page(),
    ]
    bodies += [
        " \n" + json.dumps(json.loads(valid_body), indent=2),
        page(None, {"id": "R2", "title": 'a "b"\né'}, {}),
    ]
    bodies += [
        page(
            *[
                _make_edge_case_work(rng, f"R{rng.randrange(40)}", minute)
                for minute in range(9)
            ]
        )
        for _ in range(12)
    ]
    replies = [
        make_reply(
            i, body, page=i % 7, attempt=1 + i % 2, year=rng.choice([2018, 2020, 2021])
        )
        for i, body in enumerate(bodies)
    ]
    replies += [
        make_reply(90, valid_body, status=500, subfield_id="s/1702", page=1),
        make_reply(91, valid_body, subfield_id="s/1702", page=1, attempt=2),
        make_reply(92, valid_body, subfield_id="s/unlisted"),
    ]
    return replies + replies[::3]


def _make_edge_case_stratum_rows(rng: random.Random) -> list[dict]:
    rows_by_pull = {
        "dirty": [
            paper(
                rng.choice(["hot", f"W{rng.randrange(60)}", f"w{i}"]),
                rng.choice([-1, 0, 0, 1, 3, 40]),
                year=rng.randrange(2018, 2025),
                cites_total=rng.randrange(-1, 30),
                title=rng.choice(EDGE_CASE_TITLES),
                venue=rng.choice(EDGE_CASE_VENUES),
            )
            for i in range(120)
        ],
        "rising": [paper(f"W{i}", i, year=2019 + i // 8) for i in range(40)],
        "constant": make_papers_with_targets([4] * 5),
        "": make_papers_with_targets([0, 9]),
    }
    return [
        {
            **row,
            "pull_name": name,
            "file_name": rng.choice(["B.parquet", "a.parquet"]),
            "row_no": 3 * i,
        }
        for name, rows in rows_by_pull.items()
        for i, row in enumerate(rows)
    ]


def _make_edge_case_split_lines() -> list[dict]:
    files = {
        "good.csv": ["id,band,split", "W1,0,train", "", '"W,2","3",test'],
        "moved.csv": [
            ',"split",note,band,id,split',
            '1,val,"say ""hi"", ok",2,W3,nonsense',
        ],
        "values.csv": [
            "id,band,split",
            "W1,7,training",
            "W2, 1,val ",
            "W3",
            'W4,,"a""b"',
            "W5,7,test",
        ],
        "cased.csv": ["ID,Band,split", "W1,0,train"],
        "bare.csv": ["id,band,split"],
        "headless.csv": [None, "id,band,split", "W1,0,train"],
    }
    return [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
        if line is not None
    ]


def _make_edge_case_vectors(rng: random.Random, split: list[dict]) -> list[dict]:
    unit_vec = [1.0] + [0.0] * 383
    invalid_vectors = [
        [],
        unit_vec[:-1],
        [None, *unit_vec[1:]],
        [NAN, *unit_vec[1:]],
        [INFINITY, *unit_vec[1:]],
        [2.0, *unit_vec[1:]],
    ]
    vectors = [
        {"id": row["id"], "vec": vec} for row, vec in zip(split[1:], invalid_vectors)
    ] + [{"id": "orphan", "vec": unit_vec}]
    for row in split[20:]:
        signal_dim, noise_dim = row["band"], rng.randrange(4, 12)
        vectors.append(
            {
                "id": row["id"],
                "vec": [
                    0.6 * (dim == signal_dim) + 0.8 * (dim == noise_dim)
                    for dim in range(384)
                ],
            }
        )
    return vectors


def _make_edge_case_runs(
    rng: random.Random, split: list[dict]
) -> tuple[list[dict], list[dict]]:
    eval_splits = {1: "val", 2: "test", 3: "cv", 4: None, 5: "Test", 6: "val"}
    runs = [
        {
            "run_id": run_id,
            "model": f"Model {run_id}",
            "eval_split": eval_split,
            "notes": [None, "", 'a, "b"\nc'][run_id % 3],
        }
        for run_id, eval_split in eval_splits.items()
    ]
    predictions = make_prediction_rows(
        4, ["Zebra", "High", "High", "Zebra", "Apple"], ["High"] * 5
    )
    predictions += make_prediction_rows(5, ["Zebra", "Apple"], ["Low", "Apple"])
    predictions += make_prediction_rows(99, ["Low"], ["Low"], fold=2)
    for i, row in enumerate(split):
        base_row = {
            "id": row["id"],
            "y_true": BAND_LABELS[row["band"]],
            "scored_at": START + timedelta(seconds=i),
        }
        y_pred = rng.choice([*BAND_LABELS[:3], "Very high", base_row["y_true"]])
        if row["split"] == "val":
            predictions.append({**base_row, "run_id": 1, "y_pred": y_pred})
        if i % 3 == 0:
            predictions.append(
                {
                    **base_row,
                    "run_id": 2,
                    "y_true": rng.choice(["High", "low"]),
                    "y_pred": "High",
                }
            )
        if row["split"] != "test":
            predictions.append(
                {
                    **base_row,
                    "run_id": 3,
                    "y_pred": y_pred,
                    "fold": rng.choice([1, 2, 5, None]),
                }
            )
    return runs, predictions + predictions[::7]


def _make_edge_case_log_entries(rng: random.Random) -> list[dict]:
    return [
        make_log_entry(
            entry_id,
            log_name=rng.choice(["main", "main", "trees", "Main"]),
            model=rng.choice(["RandomForest / a", "randomforest", "HistGBM / b"]),
            feature_set=rng.choice([None, "A1_all", "B3_meta_only", "other"]),
            eval_split=rng.choice([None, "cv", "test"]),
            accuracy=rng.choice([0.2, 0.3, 0.3001, 0.32, 0.5, NAN]),
            macro_f1=rng.choice([0.1, 0.12, 0.1201, 0.15, 0.4, NAN]),
            notes=rng.choice([None, "", 'a, "b"\nc']),
        )
        for entry_id in rng.sample(range(-20, 500), 150)
    ]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build all input tables, with nulls, duplicates, hot keys and invalid values wherever a table may have them."""
    rng = random.Random(7)
    papers, split = _make_labelled_papers(rng)
    papers.append(paper("same", 5, title="Title of same", cites_total=9))
    ids = [
        rng.choice(
            ["hot", f"W{rng.randrange(350, 450)}", f"W{rng.randrange(350, 450)}"]
        )
        for _ in range(300)
    ]
    works = [
        _make_edge_case_work(rng, id, minute)
        for id, minute in zip(ids, rng.sample(range(300), 300))
    ] + [work("same")]
    runs, predictions = _make_edge_case_runs(rng, split)
    titles = [
        *EDGE_CASE_TITLES,
        "Deep Benchmark Overview",
        "Deep Benchmark Overview",
        "minor erratum",
        "qqq",
        "of",
    ]
    requests = [
        make_request(i, title, [*EDGE_CASE_VENUES, "Tier 3"][i % 9])
        for i, title in enumerate(titles * 2)
    ]
    return {
        "subfields": SUBFIELDS,
        "raw_works": works + works[::5],
        "api_replies": _make_edge_case_replies(rng),
        "stratum_rows": _make_edge_case_stratum_rows(rng),
        "papers": papers,
        "frozen_split": split,
        "split_lines": _make_edge_case_split_lines(),
        "title_vectors": _make_edge_case_vectors(rng, split),
        "model_runs": runs,
        "predictions": predictions,
        "run_log": _make_edge_case_log_entries(rng),
        "title_requests": requests + requests[::2],
    }

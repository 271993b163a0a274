"""Integration tests that run the CLI commands on real files."""

import json
import os
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tenderflow.cli import main
from tenderflow.jobs import end_to_end
from tenderflow.operators.fees import DEFAULT_FEES
from tenderflow.plans import (
    evaluation,
    ingest,
    preparation,
    reports,
    routing,
    streams,
    updates,
)
from tenderflow.schemas import ATTEMPT_COLUMNS
from tenderflow.sources import tables
from tenderflow.sources.incremental import COMPACTION_INTERVAL, IncrementalTable
from tenderflow.sources.versions import get_current_version, list_versions
from tenderflow.streaming.scoring import RequestScorer
from tests.spreadsheets import build_workbook
from tests.support import (
    assert_same_rows,
    read_json_lines,
    read_table,
    run_sql,
    to_sorted_tuples,
)

# Synthetic request payload.
REQUEST = {"country": "Austria", "amount": 5, "3D_secured": 0, "card": "Visa"}


def run(command: str, **options: object) -> None:
    main(
        [
            command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


@pytest.fixture(scope="module")
def files(spark, small_dir, tmp_path_factory) -> Path:
    """Write the sample exports and synthetic requests as raw input files."""
    root = tmp_path_factory.mktemp("files")
    for name in ("workbooks", "exports", "requests"):
        (root / name).mkdir()
    for file in read_table(tables.WORKBOOKS, small_dir).sort_by("file_id").to_pylist():
        (root / f"workbooks/März {file['file_id']:09}.xlsx").write_bytes(
            file["file_bytes"]
        )
    (root / "workbooks/empty.xlsx").touch()

    lines = read_table(tables.EXPORT_LINES, small_dir).sort_by("line_id").to_pandas()
    for i, (_, file) in enumerate(lines.groupby("file_name", sort=False)):
        (root / f"exports/{i:03}.csv").write_text("\n".join(file.line_text.fillna("")))

    bodies = [json.dumps({"request_id": i, **REQUEST}) for i in (1, 2, 2, 3)]
    (root / "requests/today.jsonl").write_text("\n".join([*bodies, "not a request"]))
    return root


@pytest.fixture
def expect(spark, small_dir):
    def assert_published(
        output_dir: Path, name: str, sql: str, ignoring: tuple = ()
    ) -> None:
        expected = run_sql(sql, small_dir).drop_columns(list(ignoring))
        actual_df = get_current_version(spark, str(output_dir)).read(name)
        assert_same_rows(actual_df.select(*expected.column_names), expected)

    return assert_published


def test_report_from_csv_files(files, expect, tmp_path):
    run("report", exports=files / "exports", output=tmp_path)
    expect(tmp_path, "figures", reports.REPORT_FIGURES_SQL)


def test_saved_preprocessor_reproduces_fit_output(files, expect, tmp_path):
    loaded = tmp_path / "loaded"
    model = tmp_path / "model"
    applied = tmp_path / "applied"
    run("load-exports", exports=files / "exports", output=loaded)
    run("fit-preprocessor", attempts=loaded, output=model)
    run("apply-preprocessor", attempts=loaded, models=model, output=applied)
    expect(model, "prepared", preparation.PREPARED_EXPORTS_SQL)
    expect(applied, "prepared", preparation.PREPARED_EXPORTS_SQL)


def test_streaming_csv_ingest_matches_batch_load(files, expect, tmp_path):
    run("stream-exports", exports_inbox=files / "exports", output=tmp_path / "live")
    run(
        "table",
        name="live_attempts",
        source=tmp_path / "live",
        output=tmp_path / "copy",
    )
    expect(
        tmp_path / "copy",
        "live_attempts",
        ingest.LOADED_ATTEMPTS_SQL,
        ignoring=("line_id",),
    )


def test_superseded_lists_only_compacted_stream_commits(spark, tmp_path, capsys):
    table = IncrementalTable(spark, str(tmp_path / "table"))
    for batch_id in range(COMPACTION_INTERVAL + 1):
        table.commit(batch_id, spark.range(1, numPartitions=1))
    with pytest.raises(SystemExit, match="not the output folder of a stream"):
        run("superseded", source=tmp_path)

    (tmp_path / "checkpoint").mkdir()
    run("superseded", source=tmp_path)
    assert len(capsys.readouterr().out.splitlines()) == COMPACTION_INTERVAL - 1


def test_streamed_requests_are_scored_exactly_once(spark, files, model_dir, tmp_path):
    inbox = files / "requests"
    for _ in range(2):
        run("stream-recommend", requests_inbox=inbox, models=model_dir, output=tmp_path)
    responses = read_json_lines(tmp_path / "responses/status=accepted")
    assert sorted(
        line["request_id"] for line in responses if line["recommended_PSP"]
    ) == [1, 2, 3]
    assert RequestScorer(spark, str(tmp_path)).rejected().count() == 1


def test_run_all_resumes_after_interruption(spark, files, tmp_path, monkeypatch):
    options = {
        "workbooks": files / "workbooks",
        "requests": files / "requests",
        "trees": 3,
    }

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr("tenderflow.jobs.scoring.write_answers", interrupt)
        run("run-all", output=tmp_path, **options)
    monkeypatch.setattr(end_to_end, "train_provider_models", interrupt)
    run("run-all", output=tmp_path, **options)

    runs = {
        stage.name: len(list_versions(spark, str(stage)))
        for stage in tmp_path.iterdir()
    }
    assert runs == {
        "converted": 1,
        "loaded": 1,
        "preprocessor": 1,
        "models": 1,
        "answers": 2,
    }
    responses = read_json_lines(
        get_current_version(spark, str(tmp_path / "answers")).location("answers")
    )
    assert sorted(line["request_id"] for line in responses) == [1, 2, 3]


def test_identical_requests_without_ids_are_not_deduplicated(
    spark, model_dir, tmp_path
):
    inbox = tmp_path / "inbox"
    stream_dir = tmp_path / "live"
    inbox.mkdir()
    for name, count in (("first", 5), ("second", 2)):
        (inbox / name).write_text(
            "\ufeff" + "\r\n\n".join([json.dumps(REQUEST)] * count)
        )
        run(
            "stream-recommend",
            requests_inbox=inbox,
            models=model_dir,
            output=stream_dir,
        )
    run("recommend", requests=inbox, models=model_dir, output=tmp_path / "batch")

    batch_df = get_current_version(spark, str(tmp_path / "batch")).read(
        "recommendations"
    )
    assert batch_df.count() == 7
    assert_same_rows(
        RequestScorer(spark, str(stream_dir)).answers().drop("received_at"), batch_df
    )


def test_both_load_paths_keep_latest_record_and_run_all_detects_new_input(
    spark, tmp_path
):
    workbooks = tmp_path / "books"
    requests = tmp_path / "requests.jsonl"
    run_dir = tmp_path / "run"
    workbooks.mkdir()

    def write_workbook(i: int) -> None:
        """Write a synthetic workbook that updates the previous last attempt and adds a new one."""
        rows = [
            (
                row_id,
                datetime(2024, 1, 1),
                "two\nlines",
                i,
                1,
                DEFAULT_FEES[i % 2][0],
                0,
                "Visa",
            )
            for row_id in (i, i + 1)
        ]
        (workbooks / f"{99 - i}.xlsx").write_bytes(build_workbook(rows))
        os.utime(workbooks / f"{99 - i}.xlsx", (i + 1, i + 1))

    def run_and_count_versions(request_count: int) -> list[int]:
        if request_count:
            requests.write_text("\n".join([json.dumps(REQUEST)] * request_count))
        run(
            "run-all",
            workbooks=workbooks,
            requests=requests,
            trees=1,
            max_depth=1,
            output=run_dir,
        )
        stages = ("converted", "models", "answers")
        return [len(list_versions(spark, str(run_dir / stage))) for stage in stages]

    for i in range(20):
        write_workbook(i)
    assert run_and_count_versions(request_count=2) == [1, 1, 1]
    assert run_and_count_versions(request_count=4) == [1, 1, 2]
    assert (
        get_current_version(spark, str(run_dir / "answers"))
        .read("recommendations")
        .count()
        == 4
    )
    write_workbook(20)
    assert run_and_count_versions(request_count=0) == [2, 2, 3]

    run("convert-workbooks", workbooks=workbooks, output=tmp_path / "csv")
    run("load-exports", exports=tmp_path / "csv", output=tmp_path / "loaded")
    stepwise_df, run_all_df = (
        get_current_version(spark, str(root / "loaded"))
        .read("attempts")
        .select(*ATTEMPT_COLUMNS)
        for root in (tmp_path, run_dir)
    )
    assert_same_rows(stepwise_df, run_all_df)
    expected = [(i, "two\nlines", min(i, 20)) for i in range(22)]
    assert (
        to_sorted_tuples(stepwise_df.select("row_id", "country", "amount")) == expected
    )


def test_attempts_as_of_rebuilds_point_in_time_snapshot(small_dir, expect, tmp_path):
    attempts = tables.ATTEMPTS.path(small_dir)
    updates_path = tables.UPDATES.path(small_dir)
    run(
        "keep-versions",
        attempts=attempts,
        updates=updates_path,
        output=tmp_path / "versions",
    )
    cutoff = sorted(read_table(tables.UPDATES, small_dir)["received_at"].to_pylist())[
        200
    ]
    run("attempts-as-of", source=tmp_path / "versions", as_of=cutoff, output=tmp_path)
    updates_subquery = f"(FROM attempt_updates WHERE received_at <= '{cutoff}')"
    expected_sql = updates.MERGED_ATTEMPTS_SQL.replace(
        "attempt_updates", updates_subquery
    )
    expect(tmp_path, "attempts", expected_sql, ignoring=("update_id", "merge_action"))


def test_route_by_segment(small_dir, expect, tmp_path):
    attempts = tables.ATTEMPTS.path(small_dir)
    fees = tables.FEES.path(small_dir)
    run("build-routing-table", attempts=attempts, fees=fees, output=tmp_path / "table")
    requests = tables.REQUESTS.path(small_dir)
    run(
        "route-by-segment",
        requests=requests,
        models=tmp_path / "table",
        output=tmp_path / "out",
    )
    expect(tmp_path / "out", "recommendations", routing.SEGMENT_ROUTES_SQL)


def test_evaluate_suggestions(small_dir, expect, tmp_path):
    suggestions = tables.SUGGESTIONS.path(small_dir)
    attempts = tables.ATTEMPTS.path(small_dir)
    run(
        "evaluate-suggestions",
        suggestions=suggestions,
        attempts=attempts,
        output=tmp_path,
    )
    expect(tmp_path, "model_ranking", evaluation.FEE_ADJUSTED_SCORE_SQL)
    expect(tmp_path, "accuracy_by_dimension", evaluation.ACCURACY_BY_DIMENSION_SQL)


def test_merge_updates(small_dir, expect, tmp_path):
    attempts = tables.ATTEMPTS.path(small_dir)
    updates_path = tables.UPDATES.path(small_dir)
    run("merge-updates", attempts=attempts, updates=updates_path, output=tmp_path)
    expect(tmp_path, "attempts", updates.MERGED_ATTEMPTS_SQL)


def test_snapshot_of_streamed_updates_matches_batch_merge(small_dir, expect, tmp_path):
    attempts = tables.ATTEMPTS.path(small_dir)
    updates_path = tables.UPDATES.path(small_dir)
    run(
        "stream-updates",
        attempts=attempts,
        updates_inbox=updates_path,
        output=tmp_path / "live",
    )
    run(
        "snapshot-attempts",
        attempts=attempts,
        source=tmp_path / "live",
        output=tmp_path,
    )
    expect(tmp_path, "attempts", updates.MERGED_ATTEMPTS_SQL)


@pytest.mark.parametrize(
    ("command", "inputs", "table"),
    [
        ("load-requests", "requests", "requests"),
        ("sort-history", "attempts", "attempts"),
        ("split-attempts", "attempts", "attempts"),
        ("refresh-retry-features", "attempts updates", "retry_features"),
        ("encode-categories", "attempts models", "encoded"),
        ("scale-features", "attempts models", "scaled"),
        ("train-forest", "attempts trees max_depth", "feature_importance"),
        ("cross-validate", "attempts trees max_depth", "cross_validation"),
        ("tune-forest", "attempts trees depths", "depth_trials"),
        ("stream-hourly-stats", "attempts_inbox", "hourly_stats"),
        ("stream-retry-state", "attempts_inbox", "retry_state"),
        ("stream-failed-purchases", "attempts_inbox", "failed_purchases"),
        ("stream-request-quality", "requests_inbox", "request_quality"),
        ("stream-model-accuracy", "suggestions_inbox attempts_inbox", "model_accuracy"),
    ],
)
def test_command_writes_output_table(
    spark, small_dir, tmp_path, capsys, command, inputs, table
):
    values = {
        "attempts": tables.ATTEMPTS.path(small_dir),
        "updates": tables.UPDATES.path(small_dir),
        "requests": tables.REQUESTS.path(small_dir),
        "suggestions": tables.SUGGESTIONS.path(small_dir),
        "models": tmp_path / "models",
        **dict.fromkeys(["trees", "max_depth", "depths"], 2),
    }
    options = {name: values[name.removesuffix("_inbox")] for name in inputs.split()}
    run(command, output=tmp_path / "out", **options)
    run("table", name=table, source=tmp_path / "out")
    assert capsys.readouterr().out.count("\n|") > 1


@pytest.mark.parametrize(
    ("trainer", "command", "inputs", "table"),
    [
        ("train-baseline", "score-attempts", {"attempts": tables.ATTEMPTS}, "scores"),
        (
            "train-success-model",
            "route-by-model",
            {"requests": tables.REQUESTS},
            "recommendations",
        ),
        (None, "recommend", {"requests": tables.REQUESTS}, "recommendations"),
        (
            None,
            "stream-recommend-with-latest",
            {"requests_inbox": tables.REQUESTS},
            "live_answers",
        ),
    ],
)
def test_command_applies_saved_model(
    small_dir, model_dir, tmp_path, capsys, trainer, command, inputs, table
):
    if trainer:
        model_dir = tmp_path / "models"
        run(trainer, attempts=tables.ATTEMPTS.path(small_dir), output=model_dir)
    options = {name: source.path(small_dir) for name, source in inputs.items()}
    run(command, models=model_dir, output=tmp_path / "out", **options)
    run("table", name=table, source=tmp_path / "out")
    assert "Simplecard" in capsys.readouterr().out


def test_history_scorer_uses_model_from_stream_retrain(
    spark, small_dir, tmp_path, capsys
):
    attempts = tables.ATTEMPTS.path(small_dir)
    models = tmp_path / "models"
    run(
        "stream-retrain",
        attempts=attempts,
        updates_inbox=tables.UPDATES.path(small_dir),
        trees=2,
        models=models,
        output=tmp_path / "corrected",
    )
    run(
        "stream-recommend-with-history",
        requests_inbox=tables.REQUESTS.path(small_dir),
        attempts_inbox=attempts,
        models=models,
        output=tmp_path / "out",
    )
    run("table", name="live_answers", source=tmp_path / "out")
    assert capsys.readouterr().out.count("\n|") > 1


def test_recommend_one_scores_valid_request_and_rejects_invalid(model_dir, capsys):
    run("recommend-one", body=json.dumps(REQUEST), models=model_dir)
    response = json.loads(capsys.readouterr().out)
    assert response in [{"recommended_PSP": psp} for psp, _, _ in DEFAULT_FEES]
    with pytest.raises(SystemExit, match="missing_field"):
        run("recommend-one", body="{}", models=model_dir)


def test_named_queries_are_listed_and_run(small_dir, expect, tmp_path, capsys):
    run("queries")
    assert "stream_retry_state" in capsys.readouterr().out
    run("query", name="stream_retry_state", data=small_dir, output=tmp_path)
    expect(tmp_path, "stream_retry_state", streams.RETRY_STATE_SQL)


def test_input_with_wrong_schema_is_rejected(spark, small_dir, tmp_path):
    with pytest.raises(AnalysisException, match="row_id"):
        run("report", attempts=tables.FEES.path(small_dir), output=tmp_path)

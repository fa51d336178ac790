import json
import logging
from datetime import date
from pathlib import Path

import pytest

from tallyflow import schemas
from tallyflow.cli import main
from tallyflow.plans.catalog import JOBS
from tallyflow.storage import get_shared_root
from tests.builders import make_document, item, make_stored_row, make_uuid, write_tables
from tests.comparing import collect_sorted_values


@pytest.fixture
def settings_file(tmp_path):
    def write_settings(filename: str, **settings) -> str:
        (tmp_path / filename).write_text(json.dumps(settings, default=str))
        return str(tmp_path / filename)

    return write_settings


def _outbox(outbox_dir: Path, number: int) -> str:
    transaction = make_document(
        number, account_number=100, transaction_date=date(2024, 12, 24)
    )
    items = [
        item(name) | {"transaction_id": make_uuid(number), "line_no": line_no}
        for line_no, name in ((2, "y"), (1, "x"))
    ]
    return write_tables(
        outbox_dir, outbox_transactions=[transaction], outbox_items=items
    )


def test_outbox_to_table_end_to_end_with_restart(
    spark, tmp_path, settings_file, caplog
):
    feed_dir = tmp_path / "feed"
    consumer_configs = [
        settings_file("source.json", source={"format": "json_lines", "path": feed_dir}),
        settings_file(
            "table.json",
            outputs={"table": {"path": tmp_path / "table"}},
            checkpoint_dir=tmp_path / "cp",
        ),
    ]
    caplog.set_level(logging.INFO, "tallyflow")
    for number in (1, 2):
        producer_config = settings_file(
            "producer.json",
            outbox_dir=_outbox(tmp_path / f"outbox{number}", number),
            path=feed_dir,
        )
        assert main(["produce", producer_config]) == 0
        assert main(["consume", *consumer_configs, "--until-caught-up"]) == 0
    assert main(["export", "table", str(tmp_path / "export"), *consumer_configs]) == 0

    exported_df = spark.read.parquet(str(tmp_path / "export"))
    assert exported_df.columns == schemas.TARGET.names
    assert collect_sorted_values(exported_df, "transaction_id", "products_list") == [
        (make_uuid(1), "x,y"),
        (make_uuid(2), "x,y"),
    ]
    assert "The output table read 1 rows in batch 1" in caplog.text
    documents = [
        json.loads(line)
        for file in feed_dir.glob("part-*")
        for line in file.read_text().splitlines()
    ]
    assert [(doc["account_number"], doc["transaction_date"]) for doc in documents] == [
        (100, "2024-12-24")
    ] * 2


def test_report_accepts_arguments_and_cleans_up_intermediate_tables(
    spark, tmp_path, settings_file
):
    data_dir = write_tables(
        tmp_path / "tables", stored_transactions=[make_stored_row()]
    )
    arguments_file = settings_file("arguments.json", start="2024-06-01", days=1)
    paths_before = set(Path(get_shared_root(spark)).glob("*"))
    assert (
        main(
            [
                "run",
                "forecast_category_volume",
                data_dir,
                str(tmp_path / "out"),
                arguments_file,
            ]
        )
        == 0
    )
    forecast_df = spark.read.parquet(str(tmp_path / "out"))
    counts = dict(
        collect_sorted_values(forecast_df, "merchant_category", "actual_count")
    )
    assert counts == {"Entertainment": 0, "Food": 1, "Retail": 0}
    assert set(Path(get_shared_root(spark)).glob("*")) == paths_before


def test_replay_writes_results_and_checkpoints_to_output_dir(
    spark, odd_dir, tmp_path, settings_file
):
    arguments_file = settings_file("arguments.json", max_batch_rows=1_000)
    assert (
        main(
            [
                "run",
                "stream_summaries_to_csv",
                odd_dir,
                str(tmp_path / "out"),
                arguments_file,
            ]
        )
        == 0
    )
    assert {path.name for path in (tmp_path / "out").iterdir()} == {
        "csv",
        "checkpoints",
    }


def test_invalid_settings_exit_with_status_2_and_error_message(settings_file, capsys):
    assert main(["consume", settings_file("empty.json")]) == 2
    assert (
        main(
            [
                "run",
                "merchant_rollup",
                "tables",
                "out",
                settings_file("extra.json", limit=1),
            ]
        )
        == 2
    )
    assert capsys.readouterr().err.splitlines() == [
        "Bad settings: settings: missing source, checkpoint_dir, outputs",
        "Bad settings: merchant_rollup: unknown limit; known are none",
    ]


def test_jobs_command_lists_every_job_with_description(capsys):
    assert main(["jobs"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert lines[::2] == list(JOBS)
    assert all(description.endswith(".") for description in lines[1::2])

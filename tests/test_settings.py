"""Settings are fully validated before Spark starts. The addresses and password here are dummy values."""

import inspect
import json
from datetime import timedelta
from pathlib import Path

import pytest

from tallyflow import settings
from tallyflow.consumer import OUTPUTS, ConsumerSettings
from tallyflow.plans.catalog import LOADS, REPORTS
from tallyflow.producer import ProducerSettings

EXAMPLE_CONFIG_PATHS = sorted((Path(__file__).parent.parent / "config").glob("*.json"))
VALID_CONFIG = {
    "source": {"format": "json_lines", "path": "in"},
    "checkpoint_dir": "cp",
    "outputs": {"table": {"path": "out"}},
}


def _parse_settings(tmp_path, *configs) -> ConsumerSettings:
    config_paths = [tmp_path / f"{index}.json" for index in range(len(configs))]
    for path, config in zip(config_paths, configs):
        path.write_text(config if isinstance(config, str) else json.dumps(config))
    return ConsumerSettings.parse(settings.load(config_paths))


def test_later_config_files_override_earlier_ones_per_key(tmp_path):
    parsed = _parse_settings(
        tmp_path,
        VALID_CONFIG,
        {"outputs": {"table": {"interval": "2 minutes"}}, "source": {"path": "other"}},
    )
    assert parsed.outputs == {
        "table": {"path": "out", "interval": timedelta(minutes=2)}
    }
    assert parsed.source.path == "other"


def test_default_trigger_intervals_for_table_and_file_outputs():
    assert [OUTPUTS[name].interval.seconds for name in ("table", "json", "csv")] == [
        10,
        15,
        15,
    ]


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ("{not json", "cannot read"),
        ([], "must be a JSON object"),
        ({"checkpoint": "cp"}, "settings: unknown checkpoint"),
        ({"checkpoint_dir": ""}, "checkpoint_dir must be text"),
        ({"source": {"format": "carrier pigeon"}}, "source.format must be one of"),
        ({"source": {"format": "kafka"}}, "source: unknown path"),
        ({"source": {"max_batch_files": 0}}, "at least 1"),
        ({"source": {"max_batch_files": True}}, "whole number"),
        ({"outputs": {"tabel": {}}}, "outputs: unknown tabel"),
        ({"outputs": {"csv": {}}}, "outputs.csv: missing path"),
        (
            {"outputs": {"table": {"interval": 10}}},
            "outputs.table.interval must be a length of time",
        ),
        (
            {"outputs": {"table": {"connector": {"options": {}}}}},
            "outputs.table.connector: missing format",
        ),
        (
            {"outputs": {"category_totals": {"path": "totals", "key": "amount"}}},
            "key must be one of",
        ),
        ({"outputs": {"new_location_alerts": {"path": "alerts"}}}, "missing history"),
        (
            {"outputs": {"monthly_totals": {"path": "m", "history": "h"}}},
            "takes changes, but the source has messages",
        ),
        (
            {"source": {"format": "archive", "records": "documents"}},
            "takes messages, but the source has documents",
        ),
        ({"outputs": {"csv": {"path": "out/"}}}, "must not lie in"),
        ({"outputs": {"table": {"path": "in/table"}}}, "must not lie in source.path"),
    ],
)
def test_invalid_settings_raise_descriptive_errors(tmp_path, change, complaint):
    with pytest.raises(settings.SettingsError, match=complaint):
        _parse_settings(tmp_path, VALID_CONFIG, change)


@pytest.mark.parametrize(
    "destinations", [{}, {"path": "feed", "connector": {"format": "kafka"}}]
)
def test_producer_requires_exactly_one_destination(destinations):
    with pytest.raises(settings.SettingsError, match="either path or connector"):
        ProducerSettings.parse({"outbox_dir": "tables", **destinations})


def test_settings_repr_omits_connector_options(tmp_path):
    connector = {"format": "jdbc", "options": {"password": "made-up"}}
    assert "made-up" not in repr(
        _parse_settings(
            tmp_path, VALID_CONFIG, {"outputs": {"table": {"connector": connector}}}
        )
    )


@pytest.mark.parametrize("example", EXAMPLE_CONFIG_PATHS, ids=lambda path: path.name)
def test_example_configs_are_valid(example):
    config = settings.load([example])
    config.pop("spark", None)
    (
        ConsumerSettings if example.name.startswith("consumer") else ProducerSettings
    ).parse(config)


@pytest.mark.parametrize(
    "job", [*REPORTS.values(), *LOADS.values()], ids=lambda job: job.__name__
)
def test_job_arguments_round_trip_through_json(job):
    supplied_params = ("spark", "data_dir", "output_dir")
    parameters = inspect.signature(job).parameters
    defaults = {
        name: parameter.default
        for name, parameter in parameters.items()
        if name not in supplied_params
    }
    assert (
        settings.parse_kwargs(
            job, json.loads(json.dumps(defaults, default=str)), "job", supplied_params
        )
        == defaults
    )

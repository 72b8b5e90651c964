"""Test settings files and the CLI end to end, from export conversion to reports."""

from __future__ import annotations

from pathlib import Path

import pytest

from claimloom.cli import main
from claimloom.queries import exports_sql, quality_sql
from claimloom.schemas import FEED_SCHEMAS
from claimloom.settings import QualityGateMode, Settings
from claimloom.sources.feeds import FeedSource
from tests.comparing import assert_matches_sql


@pytest.fixture(scope="module")
def settings_file(spark, odd, tmp_path_factory):
    """Populate a store from a converted export and return the path of its settings file."""
    folder = tmp_path_factory.mktemp("cli")
    feed_paths = [
        f'feeds.{feed}.path = "{folder}/feeds/{feed}"' for feed in FEED_SCHEMAS
    ]
    feed_options = [f'feeds.{feed}.options.multiLine = "true"' for feed in FEED_SCHEMAS]
    path = folder / "settings.toml"
    path.write_text(
        "\n".join(
            [f'root = "{folder}/store"', 'gate = "report"', *feed_paths, *feed_options]
        )
    )
    main(["convert", "--parquet", odd.folder, str(folder / "feeds")])
    main(["refresh", "--settings", str(path)])
    return str(path)


def run(spark, tmp_path, *args):
    main([*args, "--output", str(tmp_path / "result")])
    return spark.read.parquet(str(tmp_path / "result"))


def test_sql_command_queries_stored_tables(spark, odd, settings_file, tmp_path):
    statement = "SELECT * EXCEPT (source_max_last_touched_at) FROM gold_monthly_cost_by_plan_state"
    result_df = run(spark, tmp_path, "sql", "--settings", settings_file, statement)
    assert_matches_sql(result_df, odd.duck, exports_sql.EXPORT_COSTS_WITHOUT_LOAD_TIME)


def test_report_command_reads_from_store(spark, settings_file, tmp_path):
    (status,) = run(
        spark, tmp_path, "report", "store_status", "--settings", settings_file
    ).collect()
    assert status.total_claims_processed > 0
    assert (status.quality_score[-3:], status.last_run_status) == (
        "/77",
        "partial_failure",
    )


def test_query_command_runs_named_query(spark, odd, tmp_path):
    result_df = run(spark, tmp_path, "query", "profile_claims", "--inputs", odd.folder)
    assert_matches_sql(result_df, odd.duck, quality_sql.PROFILE_CLAIMS)


def test_loads_example_settings():
    settings = Settings.load(Path(__file__).parent.parent / "conf" / "example.toml")
    assert (settings.gate, settings.incremental, set(settings.feeds)) == (
        QualityGateMode.STRICT,
        True,
        set(FEED_SCHEMAS),
    )
    assert (settings.keys("claims"), settings.feeds["claims"].format) == (
        ["claim_id"],
        "csv",
    )
    assert settings.folder("silver") == f"{settings.root}/silver"


@pytest.mark.parametrize(
    "wrong",
    [
        {"gate": "lenient"},
        {"formats": {"platinum": "orc"}},
        {"merge_keys": {"claims": []}},
        {"merge_keys": {"claims": ["claim_id", "colour"]}},
        {"read_only": ["claim"]},
        {
            "incremental": False,
            "feeds": {"claims": FeedSource("landing", new_files_only=True)},
        },
    ],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        Settings("store", **wrong)

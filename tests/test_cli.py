import pytest

from footfall import cli
from footfall.schemas import FEATURES, FEED_RESPONSES, RUN_PREDICTIONS
from footfall.sources.database import new_scratch_table
from footfall.sources.tables import read_table
from tests.support import to_feed_responses, generate_network_readings, make_prediction


@pytest.fixture
def run(spark):
    return lambda command_line: cli.run_command(
        spark, cli.build_parser().parse_args(command_line.split())
    )


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"usage: footfall {command}" in capsys.readouterr().out


def test_features_job_reads_ingest_output_from_jdbc_table(
    spark, run, stored, configure, tmp_path
):
    raw_table = new_scratch_table(spark, "raw")
    configure("spark.footfall.jdbc.url", raw_table.url)
    responses_path = stored(
        to_feed_responses(generate_network_readings(days=3, groups=1)), FEED_RESPONSES
    )
    window_args = "--as-of 2022-05-07 --history-days 2"
    assert (
        run(
            f"ingest --responses {responses_path} --target db:{raw_table.name} {window_args}"
        )
        == 12
    )
    run(
        f"features --source db:{raw_table.name} --target {tmp_path}/f --mode inference --own-hours"
    )
    assert read_table(spark, f"{tmp_path}/f", FEATURES).count() == 6


def test_stream_command_accepts_constructor_and_run_options(run, stored, tmp_path):
    predictions_path = stored(
        [make_prediction("2022-05-04", 1.0, run_id=n) for n in (2, 1)], RUN_PREDICTIONS
    )
    latest_df = run(
        f"stream-predictions --folder {tmp_path}/job --predictions {predictions_path}"
    )
    assert [row.run_id for row in latest_df.collect()] == [2]


def test_failed_job_exits_with_status_one(spark, stored, tmp_path, caplog):
    command_line = f"daily --responses {stored([], FEED_RESPONSES)} --folder {tmp_path} --as-of today@2022"
    assert cli.main(command_line.split()) == 1
    assert "no readings for the days before 2022-" in caplog.text

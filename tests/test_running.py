"""Test the CLI and the scratch directories that jobs use for temporary files."""

from pathlib import Path

import pytest

from openslip.cli import available_jobs, main
from openslip.workspace import Scratch, get_shared_folder
from tests.support.made_up import SMALL_DELIVERY, zipped


@pytest.fixture
def drop_folder(tmp_path) -> str:
    (tmp_path / "events_1.zip").write_bytes(zipped(SMALL_DELIVERY))
    (tmp_path / "events_2.zip").write_text("made up, and not an archive")
    return str(tmp_path)


def test_load_and_report(spark, drop_folder, capsys):
    assert (
        main(["load", "--location", drop_folder, "--namespace", "loaded"], spark) == 0
    )
    assert main(["report", "--namespace", "loaded"], spark) == 0
    stdout = capsys.readouterr().out
    assert (
        "receipt_events: 6 rows" in stdout
        and "refused_archives: 1 rows" in stdout
        and "a.example" in stdout
    )
    assert (
        main(["watch", "--location", drop_folder, "--namespace", "loaded"], spark) == 0
    )
    assert (
        spark.table("loaded.open_events_historical").count()
        == spark.table("loaded.refused_archives").count()
        == 1
    )
    assert main(["retract", "1", "--namespace", "loaded"], spark) == 0
    assert spark.table("loaded.receipt_events").isEmpty()
    assert (
        main(["merge", "--location", drop_folder, "--namespace", "loaded"], spark) == 0
    )
    assert spark.table("loaded.receipt_events").count() == 6


def test_load_and_watch_break_ties_consistently_despite_unrelated_files(
    spark, tmp_path
):
    for name in ("10.zip", "b9.zip", "a9.zip", "unnumbered.zip"):
        (tmp_path / name).write_bytes(
            zipped(
                {
                    "receipt_events.csv": f"id,memo\nr,{name}\n",
                    "open_events.csv": "id\n",
                }
            )
        )
    (tmp_path / "readme.txt").write_text("made up, and not an archive")
    for command in ("load", "watch"):
        assert (
            main(
                [
                    command,
                    "--location",
                    str(tmp_path),
                    "--namespace",
                    f"tied_{command}",
                ],
                spark,
            )
            == 0
        )
        assert spark.table(f"tied_{command}.receipt_events").first().memo == "a9.zip"
        history = (
            spark.table(f"tied_{command}.receipt_events_historical")
            .orderBy("row_num")
            .collect()
        )
        assert [row.memo for row in history] == ["b9.zip", "10.zip", "unnumbered.zip"]


def test_watch_validate_and_report(spark, drop_folder, capsys):
    for command in ("watch", "validate"):
        assert (
            main([command, "--location", drop_folder, "--namespace", command], spark)
            == 0
        )
    assert main(["report", "--namespace", "watch"], spark) == 0
    stdout = capsys.readouterr().out
    assert "not_zip" in stdout and "a.example" in stdout
    assert main(["load", "--location", drop_folder, "--namespace", "watch"], spark) == 0
    assert "receipt_events: 6 rows" in capsys.readouterr().out


def test_reloading_files_lists_replaced_tables_as_unused(spark, tmp_path, capsys):
    for name, body in SMALL_DELIVERY.items():
        (tmp_path / name).write_text(body)
    for _ in range(2):
        assert (
            main(
                ["load-files", "--location", str(tmp_path), "--namespace", "loose"],
                spark,
            )
            == 0
        )
    assert "bad_amount" in capsys.readouterr().out
    assert main(["unused", "--namespace", "loose"], spark) == 0
    replaced = sorted(
        Path(folder).parent.name for folder in capsys.readouterr().out.splitlines()
    )
    assert (
        replaced
        == "malformed_records open_events open_events_rejects receipt_events receipt_events_rejects".split()
    )


def test_run_writes_job_output(spark, odd_dir, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert "duplicate_count: " in capsys.readouterr().out
    assert main(["jobs", "duplicate_count"]) == 0
    assert "tied_ids" in capsys.readouterr().out
    assert (
        main(
            ["run", "duplicate_count", odd_dir, "--output", str(tmp_path / "result")],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 2


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in available_jobs() if f"`{name}`" not in readme] == []


def test_failures_print_descriptive_errors(spark, configure, odd_dir, tmp_path, capsys):
    assert main(["report"], spark) == 1
    assert "OPENSLIP_NAMESPACE" in capsys.readouterr().err
    assert (
        main(
            ["load", "--location", str(tmp_path / "absent"), "--namespace", "unused"],
            spark,
        )
        == 1
    )
    assert "does not exist" in capsys.readouterr().err
    configure({"spark.openslip.hotKeyRows": "50k"})
    assert main(["run", "version_rank", odd_dir], spark) == 1
    assert "hotKeyRows must be a whole number" in capsys.readouterr().err


def test_scratch_space_uses_shared_folder_and_cleans_up_only_its_own_files(
    spark, configure, tmp_path
):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False})
    configure({"spark.checkpoint.dir": tmp_path})
    (tmp_path / "neighbour").mkdir()
    with Scratch(spark, "test") as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
        assert len(list(tmp_path.iterdir())) == 2
    assert list(Path(get_shared_folder(spark)).iterdir()) == [tmp_path / "neighbour"]

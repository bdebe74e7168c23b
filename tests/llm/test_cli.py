"""Test that the CLI writes a job's full result and never overwrites existing output."""

import pytest

from tests.compare import assert_same_rows
from vitalake.llm.cli import main, run_as_command
from vitalake.llm.queries import exact_dedup


def test_named_job_writes_result(spark, corpus_dir, tmp_path):
    output_dir = str(tmp_path / "copies")
    main(["exact_dedup", "--tables", corpus_dir, "--result", output_dir])
    assert_same_rows(
        spark.read.parquet(output_dir).collect(),
        exact_dedup(spark, corpus_dir).collect(),
    )


def test_rejects_existing_output_dir_before_running_job(spark, corpus_dir, tmp_path):
    def job(*_):
        pytest.fail("The job must not start")

    with pytest.raises(SystemExit, match="exists already"):
        run_as_command(job, ["--tables", corpus_dir, "--result", str(tmp_path)])


def test_help_includes_job_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert f"exact_dedup {exact_dedup.__doc__}" in " ".join(
        capsys.readouterr().out.split()
    )

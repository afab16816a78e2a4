"""Tests for the corpus jobs CLI."""

import pytest
from pyspark.errors import AnalysisException

from pricetrail.llm.cli import JOBS, main
from tests.compare import collect_rows
from tests.llm.corpus import make_numbered_documents


def test_job_writes_output_and_fails_if_it_exists(spark, tmp_path):
    make_numbered_documents(spark, ["a b", "A  b", "c", None]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    output_path = f"{tmp_path}/result"
    args = ["document_fingerprints", "--data", str(tmp_path), "--output", output_path]
    main(args)
    fingerprints = [
        fingerprint for _, fingerprint in collect_rows(spark.read.parquet(output_path))
    ]
    assert (
        len(fingerprints) == 4
        and fingerprints[0] == fingerprints[1]
        and len(set(fingerprints)) == 3
    )
    with pytest.raises(AnalysisException, match="already exists"):
        main(args)


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)

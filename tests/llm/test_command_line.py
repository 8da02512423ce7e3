"""Tests for the corpus report CLI."""

import pytest
from pyspark.errors import AnalysisException

from eventlens.llm import queries
from eventlens.llm.__main__ import REPORTS, main
from tests.llm.corpus import collect_row_counts


def test_writes_report_and_fails_if_output_exists(spark, recorded, tmp_path):
    args = ["token_counts", "--data", recorded, "--output", f"{tmp_path}/counts"]
    main(args)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(args)
    assert collect_row_counts(
        spark.read.parquet(f"{tmp_path}/counts")
    ) == collect_row_counts(queries.token_counts(spark, recorded))


def test_help_lists_every_report(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(report.__name__ in help_text for report in REPORTS)

"""Test the corpus reports CLI."""

import re
from importlib.resources import files

from clicktide.llm.__main__ import REPORTS, main


def test_writes_report_to_output_path(spark, data_dir, sample, tmp_path):
    output = str(tmp_path / "spans")
    main(
        ["personal_data_spans", "--data-dir", data_dir("sf0.001"), "--output", output],
        spark,
    )
    assert spark.read.parquet(output).count() == sample("documents").count()


def test_readme_lists_every_report():
    readme = (files("clicktide.llm") / "README.md").read_text(encoding="utf-8")
    assert set(REPORTS) <= set(re.findall(r"`(\w+)`", readme))

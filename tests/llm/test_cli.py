"""Tests for the corpus operator CLI."""

import pytest

from lakestage.llm import cli
from tests.llm.corpus import documents
from tests.support import to_multiset


def test_help_lists_all_plans(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(plan.__name__ in help_text for plan in cli.PLANS)


def test_writes_output_and_refuses_to_overwrite(spark, tmp_path, own_settings):
    documents(spark, [(1, "two words"), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    argv = [
        "shard_documents",
        "--tables",
        str(tmp_path),
        "--output",
        f"{tmp_path}/places",
    ]
    cli.main(argv)
    with pytest.raises(SystemExit, match="exists already"):
        cli.main(argv)
    output_df = spark.read.parquet(f"{tmp_path}/places")
    assert to_multiset(output_df.select("doc_id", "size")) == to_multiset(
        [(1, 25), (2, 16)]
    )

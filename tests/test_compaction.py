"""Tests for reading compacted datasets."""

import pytest

from lakestage import registry
from lakestage.jobs.maintenance import compact, read_compacted
from lakestage.plans.uploads import compact_dataset
from tests.support import to_multiset, objects, get_physical_plan, write_raw_files


def test_compacted_files_are_read_with_csv_scan(spark, tmp_path):
    contents = {
        "a.csv": 'client_id,remarks\r\n007," x\r\n""y"\r\n',
        "b.csv": "status\nNA\n",
    }
    contents_by_key = {
        registry.IMMUNIZATION_PREFIX + name: text for name, text in contents.items()
    }
    objects(spark, contents_by_key).write.parquet(f"{tmp_path}/lake_objects.parquet")
    compacted_df = compact_dataset(spark, str(tmp_path))
    assert "Scan csv" in get_physical_plan(compacted_df)
    assert to_multiset(
        compacted_df.select("client_id", "remarks", "status", "city")
    ) == to_multiset([("007", ' x\r\n"y', None, None), (None, None, "NA", None)])


@pytest.mark.parametrize("other", ["City", "", "_c0", "a.b"])
def test_columns_are_resolved_by_exact_name(lake, other):
    dataset = write_raw_files(
        lake.dataset("d", "odd"), {"a.csv": f"{other},city\n1,2\n", "_note": "x"}
    )
    compact(dataset)
    assert to_multiset(read_compacted(dataset, ["city", "absent"])) == to_multiset(
        [("2", None)]
    )

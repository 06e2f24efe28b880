"""Tests for storing objects, reading them with per-file headers, consolidation and compaction."""

import io
import re
from datetime import datetime

import pandas as pd
import pytest
from pyspark.errors import PySparkException

from lakestage import DatasetError
from lakestage.jobs.maintenance import compact
from lakestage.operators.consolidation import (
    Consolidation,
    get_first_records,
    index_records,
)
from lakestage.operators.uploads import read_by_name, read_with_header
from lakestage.plans import uploads as upload_plans
from lakestage.sources.listing import list_files
from lakestage.sources.objects import DataFiles, store_objects
from tests.support import (
    to_multiset,
    read_file_contents,
    objects,
    parse_csv,
    get_physical_plan,
    write_raw_files,
    table,
    make_uploads,
)

SCHEMA_DRIFT_FILES = {
    "b.csv": "price,id\n2.5,3\n",
    "a.csv": 'id,note\n1,"two\nlines"\n2,NA\n',
    "c/empty.csv": "id,flag\n",
    "c/d.csv": "id,note,flag\n4,x,TRUE\n5\n5\n",
}


def test_object_keys_stay_under_root_and_round_trip(spark, lake, tmp_path):
    names = ["../../../up", "_in/.hidden/a", "a//b", "12:30 100%.csv", "é+[1]*", "%%2E"]
    names += ["x._COPYING_", "a"]
    contents = {f"d/set/{name}": f"a\n{name}\n" for name in names}
    ignored = dict.fromkeys(
        ["d/set/_SUCCESS", "d/set/_a=b", "d/set/..", "d/set2/f"], "x"
    )
    ignored["d/set/empty"] = ""
    assert store_objects(objects(spark, contents | ignored), lake) == len(
        contents | ignored
    )
    assert [path.name for path in tmp_path.iterdir()] == ["a lake+1"]
    data_files = DataFiles(lake.dataset("d", "set"))
    assert to_multiset(
        data_files.read().select("object_key", "content")
    ) == to_multiset(contents.items())
    sizes = [(key, len(content.encode())) for key, content in contents.items()]
    assert to_multiset(
        data_files.listing.select("object_key", "size_bytes")
    ) == to_multiset(sizes)


def test_prefix_without_data_files_raises_dataset_error(lake):
    dataset = write_raw_files(
        lake.dataset("d", "bare"), {"_SUCCESS": "x", "failed.csv": ""}
    )
    with pytest.raises(DatasetError, match="d.bare: there is no data file"):
        DataFiles(dataset)


def test_externally_written_files_are_hidden_by_basename_only(lake):
    data_paths = ["a.csv", "_late/b.csv", ".old/c.csv"]
    files = dict.fromkeys(
        [*data_paths, "_late/_d.csv", "_temporary/0/unfinished.csv"], "n\n1\n"
    )
    files_df = DataFiles(write_raw_files(lake.dataset("d", "set"), files)).read()
    assert to_multiset(files_df.select("object_key")) == to_multiset(
        (f"d/set/{name}",) for name in data_paths
    )


def test_listing_is_independent_of_folders_per_task(spark, lake):
    files = {
        f"{a}/{b}/_{c}": "x" * c for a in "ab" for b in (".x", "_y") for c in range(2)
    }
    folder = write_raw_files(lake.dataset("d", "set"), {**files, "top": ""}).path
    expected = to_multiset(
        [*((name, len(text)) for name, text in files.items()), ("top", 0)]
    )
    for folders_per_task in (0, 100):
        assert (
            to_multiset(
                list_files(spark, folder, folders_per_task).drop("last_modified")
            )
            == expected
        )


def test_unescaped_quote_does_not_drop_records_in_large_file(lake):
    record = '1,"' + "long line\n" * 5000 + '"\n'
    dataset = write_raw_files(
        lake.dataset("d", "big"), {"1.csv": 'a,b\n0,5" needle\n' + record * 200}
    )
    assert to_multiset(read_by_name(DataFiles(dataset).read(), ["a"])) == to_multiset(
        [("0",), *[("1",)] * 200]
    )


def test_only_objects_under_requested_prefix_are_stored(spark, tables_dir, monkeypatch):
    stored_keys = []

    def store_and_capture_keys(objects_df, lake):
        stored_keys.extend(key for (key,) in objects_df.select("object_key").collect())
        return store_objects(objects_df, lake)

    monkeypatch.setattr(upload_plans, "store_objects", store_and_capture_keys)
    upload_plans.read_dataset_csv(spark, tables_dir)
    assert {key.split("/")[1] for key in stored_keys} == {"Employees"}


@pytest.mark.usefixtures("as_on_large_data")
def test_indexing_does_not_shuffle_file_contents(lake):
    data_files = DataFiles(
        write_raw_files(lake.dataset("d", "drift"), SCHEMA_DRIFT_FILES)
    )
    for indexed_df in (
        Consolidation(data_files).indexed_rows(),
        index_records(data_files.read(), ["id"]),
    ):
        shuffle_inputs = re.findall(
            r"\) Exchange\nInput .*", get_physical_plan(indexed_df)
        )
        assert shuffle_inputs and not any(
            "content" in columns for columns in shuffle_inputs
        )


@pytest.mark.usefixtures("as_on_large_data")
def test_consolidation_matches_pandas(lake):
    pandas_dfs = [
        pd.read_csv(io.StringIO(SCHEMA_DRIFT_FILES[key]), dtype=str)
        for key in sorted(SCHEMA_DRIFT_FILES)
    ]
    combined_csv = pd.concat(pandas_dfs, ignore_index=True).to_csv(
        index_label="row_index"
    )
    expected_df = pd.read_csv(io.StringIO(combined_csv)).astype(object)
    expected_rows = expected_df.where(expected_df.notna(), None).values.tolist()

    dataset = write_raw_files(lake.dataset("d", "drift"), SCHEMA_DRIFT_FILES)
    consolidation = Consolidation(DataFiles(dataset))
    assert list(consolidation.types.values()) == [
        "bigint",
        "string",
        "double",
        "boolean",
    ]
    assert consolidation.indexed_rows().columns == list(expected_df.columns)
    assert to_multiset(consolidation.indexed_rows()) == to_multiset(expected_rows)
    assert [list(row) for row in consolidation.head(4).collect()] == expected_rows[:4]


def test_get_first_records_spans_files_without_parsing_later_files(spark, tmp_path):
    leading_files = {f"{n:02}.csv": "id\n" for n in range(50)}
    trailing_files = {f"z{n:03}.csv": "id\n9\n" for n in range(400)}
    objects(spark, leading_files | SCHEMA_DRIFT_FILES | trailing_files).write.parquet(
        str(tmp_path / "objects")
    )
    guard_expr = (
        "if(object_key < 'z350', content, raise_error('parsed too far')) AS content"
    )
    objects_df = spark.read.parquet(str(tmp_path / "objects")).selectExpr(
        "object_key", guard_expr
    )
    first_records_df = get_first_records(objects_df, "", ["id"], 3)
    assert to_multiset(first_records_df) == to_multiset(
        [(0, "a.csv", "1"), (1, "a.csv", "2"), (2, "b.csv", "3")]
    )


def test_records_with_extra_fields_are_truncated_skipped_or_raise(lake):
    data_files = DataFiles(
        write_raw_files(lake.dataset("d", "set"), {"long.csv": "a,b\n1,2\n3,4,\n"})
    )
    files_df = data_files.read()
    assert to_multiset(
        read_by_name(files_df, ["b"], long_records="cut")
    ) == to_multiset([("2",), ("4",)])
    assert to_multiset(
        read_by_name(files_df, ["b"], long_records="skip")
    ) == to_multiset([("2",)])
    for read in (
        lambda: read_by_name(files_df, ["b"]).count(),
        lambda: Consolidation(data_files),
    ):
        with pytest.raises(
            PySparkException, match="Record 2 of d/set/long.csv is longer"
        ):
            read()


def test_fixed_header_is_validated_in_header_only_file(spark):
    files_df = make_uploads(spark, {"good.csv": "a,b\n1,2\n", "bad.csv": "a,B\n"})
    with pytest.raises(PySparkException, match="bad.csv has the header"):
        read_with_header(files_df, ["a", "b"]).count()


def test_read_by_name_parses_once_without_extra_shuffle(lake):
    files_df = DataFiles(
        write_raw_files(lake.dataset("d", "drift"), SCHEMA_DRIFT_FILES)
    ).read()
    single_column_plan = get_physical_plan(read_by_name(files_df, ["id"]))
    filtered_plan = get_physical_plan(
        read_by_name(files_df, ["id", "note", "flag"]).where("note <> id")
    )
    assert filtered_plan.count("Exchange") == get_physical_plan(files_df).count(
        "Exchange"
    )
    assert filtered_plan.count("regexp_extract") == single_column_plan.count(
        "regexp_extract"
    )


def test_compaction_preserves_all_records_under_merged_header(lake):
    files = {**SCHEMA_DRIFT_FILES, "e.csv": "ID,id,\n007,6,blank\n"}
    dataset = write_raw_files(lake.dataset("d", "drift"), files)
    sibling_dataset = write_raw_files(lake.dataset("d", "drift2"), SCHEMA_DRIFT_FILES)
    columns = ["id", "note", "price", "flag", "ID", ""]
    original_rows = to_multiset(read_by_name(DataFiles(dataset).read(), columns))
    for _ in range(2):
        assert compact(dataset) == original_rows.total()
        (content,) = read_file_contents(dataset).values()
        assert parse_csv(content.decode())[0] == columns
        assert (
            to_multiset(read_by_name(DataFiles(dataset).read(), columns))
            == original_rows
        )
    assert sibling_dataset.files() == sorted(SCHEMA_DRIFT_FILES)


def test_compaction_preserves_declared_types(spark, lake):
    dataset = lake.dataset("d", "typed")
    df = table(
        spark, "n bigint, t timestamp_ntz", [(1, datetime(2024, 3, 10, 2, 30, 0, 1))]
    )
    dataset.append(df)
    dataset.append(df)
    compact(dataset)
    assert (len(dataset.files()), to_multiset(dataset.read())) == (
        1,
        to_multiset(df.union(df)),
    )


def test_compacted_file_count_depends_on_target_file_size(lake):
    files = {f"{n}.csv": "a,b\n" + "1,2\n" * 24 for n in range(40)}
    dataset = write_raw_files(lake.dataset("d", "many"), files)
    compact(dataset, file_bytes=2000)
    assert len(dataset.files()) == 2

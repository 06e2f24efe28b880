"""Run every plan on sample, edge-case and empty tables, checking against any reference SQL."""

import importlib
import inspect
import pkgutil

import pytest

import lakestage.plans
from lakestage import DatasetError
from tests import awkward_tables
from tests.support import assert_matches_sql, get_physical_plan

PLAN_MODULES = [
    importlib.import_module(f"lakestage.plans.{module_info.name}")
    for module_info in pkgutil.iter_modules(lakestage.plans.__path__)
]
PLANS = [
    pytest.param(plan, getattr(module, f"{name.upper()}_SQL", None), id=name)
    for module in PLAN_MODULES
    for name, plan in inspect.getmembers(module, inspect.isfunction)
    if plan.__module__ == module.__name__
    and not name.startswith("_")
    and "tables_dir" in inspect.signature(plan).parameters
]
FILE_BASED_PLANS = {
    "read_dataset_csv",
    "read_csv_inferred",
    "consolidate_prefix",
    "compact_dataset",
    "inventory_lake_folders",
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    return awkward_tables.write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return awkward_tables.write_tables(tmp_path_factory.mktemp("empty"), empty=True)


def validate_plan(spark, plan, statement, tables_dir):
    result = plan(spark, tables_dir)
    if statement:
        assert_matches_sql(result, statement, tables_dir)
    else:
        result.collect()
    return result


@pytest.mark.parametrize(("plan", "statement"), PLANS)
def test_plan_on_sample_tables(spark, tables_dir, plan, statement):
    validate_plan(spark, plan, statement, tables_dir)


@pytest.mark.usefixtures("as_on_large_data")
@pytest.mark.parametrize(("plan", "statement"), PLANS)
def test_plan_on_edge_case_tables(spark, awkward_dir, plan, statement, written_plans):
    result = validate_plan(spark, plan, statement, awkward_dir)
    physical_plans = "".join([*written_plans, get_physical_plan(result)])
    assert [
        operator for operator in UNSCALABLE_OPERATORS if operator in physical_plans
    ] == []


@pytest.mark.parametrize(("plan", "statement"), PLANS)
def test_plan_on_empty_tables(spark, empty_dir, plan, statement):
    if plan.__name__ in FILE_BASED_PLANS:
        with pytest.raises(DatasetError, match="bronzehealth"):
            plan(spark, empty_dir)
    else:
        validate_plan(spark, plan, statement, empty_dir)

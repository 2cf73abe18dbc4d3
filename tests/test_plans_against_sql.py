"""Tests that every exact query matches its reference SQL definition."""

import functools

import pytest

from secondcart.plans import inputs
from secondcart.plans.catalog import QUERIES
from secondcart.plans.sql import SqlDefinitions
from tests.support import assert_same_rows, run_sql

DEFINITIONS = SqlDefinitions()


@pytest.fixture(scope="module", autouse=True)
def features_built_once():
    """Cache each dataset's feature table across queries, since building it dominates run time."""
    with pytest.MonkeyPatch.context() as patch:
        cached_features = functools.cache(inputs.stored_features)
        patch.setattr(inputs, "stored_features", cached_features)
        patch.setattr(inputs, "features", cached_features)
        patch.setattr(
            inputs, "stored_labelled", functools.cache(inputs.stored_labelled)
        )
        yield


@pytest.fixture(params=["sample", "edge cases"])
def folder(request, shop_folder) -> str:
    if request.param == "sample":
        return str(request.getfixturevalue("data_root") / "sf0.01")
    return shop_folder


@pytest.mark.parametrize("name", [name for name in QUERIES if name in DEFINITIONS])
def test_query_matches_sql_definition(spark, folder, name):
    assert_same_rows(
        QUERIES[name](spark, folder), run_sql(DEFINITIONS.statement(name), folder)
    )

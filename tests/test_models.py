"""Every warehouse model equals its SQL statement on the extracts."""

from __future__ import annotations

import pytest

from carepulse.operators.reference_sql import MODEL_ORDER, reference_sql
from carepulse.plans import jobs
from tests.conftest import assert_same_rows, data_root


@pytest.mark.parametrize("name", MODEL_ORDER)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_model_matches_sql(spark, folder, name):
    source = str(data_root() / folder)
    df = jobs.open_warehouse(spark, source).model(name)
    assert_same_rows(df, source, reference_sql(name))

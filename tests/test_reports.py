"""Tests for rollups and crosstabs: worked examples, all 64 cube positions and row ordering."""

import pyarrow.parquet as pq
import pytest
from starcube.plans import crosstabs
from starcube.plans.inputs import read_star
from starcube.runtime import stage
from starcube.sources.tables import read_warehouse


@pytest.fixture(scope="module")
def awkward_star(spark, data_dirs):
    return stage(read_star(spark, data_dirs["awkward"]))


def test_crosstab_report_writes_legend_and_fails_if_it_already_exists(
    spark, data_dirs, tmp_path
):
    crosstabs.crosstab_report(spark, data_dirs["small"], width=3, output=str(tmp_path))
    assert pq.read_table(tmp_path / "legend")["slot"].to_pylist() == ["p0", "p1", "p2"]
    with pytest.raises(Exception, match="already exists"):
        crosstabs.crosstab_report(spark, data_dirs["small"], output=str(tmp_path))

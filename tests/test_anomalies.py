import math

import numpy as np
import pytest
from creditloom.models.scaling import RobustScaling
from creditloom.operators.features import wallet_features
from creditloom.queries import models as queries
from tests.support.compare import assert_matches_sql, collect_by_key


@pytest.fixture(scope="module")
def flags(spark, larger_tables) -> dict[str, dict]:
    return collect_by_key(queries.anomaly_flags(spark, larger_tables))


@pytest.mark.parametrize(
    "query", [queries.robust_scaler_parameters, queries.robust_scaled_features]
)
def test_scaling_matches_reference_sql(spark, tables, query):
    assert_matches_sql(query(spark, tables), tables, query.__name__)


def test_anomaly_flags_match_90th_percentile_threshold(flags):
    threshold = np.quantile([row["anomaly_score"] for row in flags.values()], 0.9)
    assert all(0 < row["anomaly_score"] <= 1 for row in flags.values())
    assert all(
        row["is_anomaly"] == (row["anomaly_score"] > threshold)
        for row in flags.values()
    )
    assert (
        0
        < sum(row["is_anomaly"] for row in flags.values())
        <= math.ceil(len(flags) / 10)
    )

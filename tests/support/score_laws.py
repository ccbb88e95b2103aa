"""Invariant checks for model scores, whose exact values cannot be reproduced in SQL."""

import math

import numpy as np
import pytest


def apply_anomaly_penalty(row: dict) -> float:
    return row["base_score"] - 200 * row["is_anomaly"]


def r_squared(rows: list[dict]) -> float:
    labels = np.array(
        [
            (
                row["penalised_score"]
                if "penalised_score" in row
                else apply_anomaly_penalty(row)
            )
            for row in rows
        ]
    )
    residuals = labels - [row["model_score"] for row in rows]
    return 1 - np.mean(residuals**2) / np.var(labels)


def assert_scores_blended(
    scores_by_wallet: dict[str, dict], rule_scores: list[dict]
) -> None:
    """Assert that each wallet has the expected rule score and a final score that blends it with the model score."""
    expected = {row["wallet"]: row["base_score"] for row in rule_scores}
    assert {
        wallet: row["base_score"] for wallet, row in scores_by_wallet.items()
    } == pytest.approx(expected, abs=1e-9)
    for row in scores_by_wallet.values():
        assert -200 <= row["model_score"] <= 920
        assert row["final_score"] == round(
            min(
                max(0.7 * apply_anomaly_penalty(row) + 0.3 * row["model_score"], 0),
                1000,
            )
        )


def assert_model_outputs_bounded(rows: list[dict]) -> None:
    """Assert that at most 10% of wallets (rounded up) are flagged and that predictions are within the label range."""
    labels = [apply_anomaly_penalty(row) for row in rows]
    assert sum(row["is_anomaly"] for row in rows) <= math.ceil(len(rows) / 10)
    assert all(min(labels) <= row["model_score"] <= max(labels) for row in rows)

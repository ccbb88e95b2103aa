"""Credit exposure: outstanding debt grouped by the loan terms that current scores qualify for."""

from pyspark.sql import DataFrame

from creditloom.frames import to_aliased_columns
from creditloom.operators.filings import TERM_COLUMNS, with_loan_terms

# An unpaid fraction up to this threshold is treated as rounding error, and the loan as closed.
_DUST_THRESHOLD = 1e-6


def debt_by_terms(
    positions: DataFrame, scores: DataFrame, loan_terms: DataFrame
) -> DataFrame:
    """Compute the borrower count, outstanding debt and largest single debt per asset and set of loan terms.

    `positions` is the output of `reserve_positions`. Debt is the amount borrowed minus the amount repaid,
    ignoring interest and liquidations. Scores with no matching terms are grouped under null terms.
    """
    open_positions = positions.filter(
        f"borrowed - repaid > borrowed * {_DUST_THRESHOLD}"
    )
    wallet_terms = with_loan_terms(
        scores.selectExpr("wallet", "rule_score AS filed_score"), loan_terms
    )
    aggregates = {
        "borrowers": "count(*)",
        "open_debt": "sum(borrowed - repaid)",
        "largest_debt": "max(borrowed - repaid)",
    }
    return (
        open_positions.join(wallet_terms, "wallet")
        .groupBy("reserve", *TERM_COLUMNS)
        .agg(*to_aliased_columns(aggregates))
    )

"""Credit scoring for lending protocol wallets, computed from their transactions with Spark."""

__version__ = "0.2.0"

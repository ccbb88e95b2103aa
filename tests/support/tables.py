"""Helpers for building small input tables."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DAY = 86_400
# Friday, 2021-01-01 00:00:00 UTC.
T0 = 1_609_459_200
ONE_TOKEN = "1000000000000000000"

_UTC_TIMESTAMP = pa.timestamp("us", "UTC")
SCHEMAS = {
    "wallet_txns": pa.schema(
        {
            "txn_id": pa.int64(),
            "user_wallet": pa.string(),
            "action_name": pa.string(),
            "epoch_seconds": pa.int64(),
            "action_data": pa.struct(
                {"amount": pa.string(), "asset_symbol": pa.string()}
            ),
            "memo": pa.string(),
            "stored_at": _UTC_TIMESTAMP,
        }
    ),
    "export_files": pa.schema(
        {
            "file_id": pa.int64(),
            "file_name": pa.string(),
            "received_at": _UTC_TIMESTAMP,
            "body": pa.string(),
        }
    ),
    "feed_messages": pa.schema(
        {
            "msg_id": pa.int64(),
            "txn_id": pa.int64(),
            "received_at": _UTC_TIMESTAMP,
            "payload": pa.string(),
        }
    ),
}


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def make_txn(
    txn_id, wallet, action, epoch_seconds, amount=ONE_TOKEN, reserve="DAI", **overrides
) -> dict:
    """Build a `wallet_txns` row."""
    return {
        "txn_id": txn_id,
        "user_wallet": wallet,
        "action_name": action,
        "epoch_seconds": epoch_seconds,
        "action_data": {"amount": amount, "asset_symbol": reserve},
        "stored_at": utc(2024, 1 + txn_id % 3, 1),
        **overrides,
    }


def make_daily_history(num_rows: int, num_wallets: int = 100) -> list[dict]:
    """Build `wallet_txns` rows with one transaction per wallet per day, cycling through deposit, borrow and repay."""
    actions = ("deposit", "borrow", "repay")
    return [
        make_txn(
            i,
            f"w{i % num_wallets}",
            actions[i // num_wallets % 3],
            T0 + i // num_wallets * DAY,
        )
        for i in range(num_rows)
    ]


def write_table(data_dir: Path, table_name: str, rows: Sequence[dict]) -> str:
    """Write an input table to `data_dir` as Parquet and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), SCHEMAS[table_name]),
        data_dir / f"{table_name}.parquet",
    )
    return str(data_dir)


def extend_tables(
    source_dir: Path,
    target_dir: Path,
    extra_rows_by_table: Mapping[str, Sequence[dict]],
) -> str:
    """Copy the given tables from `source_dir` to `target_dir`, appending the extra rows."""
    for table_name, rows in extra_rows_by_table.items():
        table = pq.read_table(source_dir / f"{table_name}.parquet")
        extended_table = pa.concat_tables(
            [table, pa.Table.from_pylist(list(rows), table.schema)]
        )
        pq.write_table(extended_table, target_dir / f"{table_name}.parquet")
    return str(target_dir)

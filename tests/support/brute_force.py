"""Row-by-row Python reference implementations of text processing that SQL cannot reproduce exactly."""

import json
import re
from collections import Counter
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from creditloom.functions.score_ranges import CLASSIFICATIONS, RANGE_NAMES
from creditloom.sources.field_names import ALIASES

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MALFORMED = object()


def read_rows(tables_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(tables_dir, f"{table_name}.parquet")).to_pylist()


def amount(text: str | None) -> float:
    numeric_text = re.sub("[^0-9.]", "", text or "")
    return (
        float(numeric_text) / 1e18
        if re.fullmatch(r"[0-9]+\.?[0-9]*|\.[0-9]+", numeric_text)
        else 0.0
    )


def parse_timestamp(text: str | None) -> datetime | None:
    text = (text or "").strip(" ")
    if re.fullmatch(r"-?\d+(\.\d+)?", text, re.ASCII):
        micros = int(Decimal(re.sub(r"(\.\d{6})\d+", r"\1", text)) * 10**6)
    elif re.fullmatch(
        r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?)?",
        text,
        re.ASCII,
    ):
        try:
            parsed = datetime.fromisoformat(text)
        except ValueError:
            return None
        micros = (
            parsed.replace(tzinfo=parsed.tzinfo or timezone.utc) - EPOCH
        ) // timedelta(microseconds=1)
    else:
        return None
    return (
        EPOCH + timedelta(microseconds=micros)
        if abs(micros) <= 9223372036 * 10**6
        else None
    )


def _reject_json_constant(constant: str):
    raise ValueError(constant)


def parse_json_with_string_numbers(text: str | None):
    try:
        return json.loads(
            text or "",
            parse_int=str,
            parse_float=str,
            parse_constant=_reject_json_constant,
        )
    except ValueError:
        return MALFORMED


def _text(record, *path: str) -> str | None:
    for key in path:
        record = record.get(key) if isinstance(record, dict) else None
    if isinstance(record, bool):
        return json.dumps(record)
    return record if isinstance(record, str) else None


class ExpectedExport:
    """Expected ingestion results for one export file."""

    def __init__(self, row: dict):
        self.file_id = row["file_id"]
        self.received_at = row["received_at"]
        self.shape, self.list_key, elements = self._locate(
            parse_json_with_string_numbers(row["body"])
        )
        self.records = [element for element in elements if isinstance(element, dict)]
        self.fields = list(
            dict.fromkeys(key for record in self.records for key in record)
        )
        self.sources = {target: self._source(target) for target in ALIASES}

    @staticmethod
    def _locate(body) -> tuple[str, str | None, list]:
        match body:
            case list():
                return "list", None, body
            case {"transactions": elements} | {"data": elements}:
                key = "transactions" if "transactions" in body else "data"
                return (
                    (key, key, elements)
                    if isinstance(elements, list)
                    else ("unsupported", None, [])
                )
            case dict():
                list_keys = [key for key in body if isinstance(body[key], list)]
                return (
                    ("first_list", list_keys[0], body[list_keys[0]])
                    if list_keys
                    else ("single", None, [body])
                )
        return "malformed" if body is MALFORMED else "unsupported", None, []

    def _source(self, target: str) -> str | None:
        preferred_path = {
            "amount": "actionData.amount",
            "reserve": "actionData.assetSymbol",
            "user": "userWallet",
        }.get(target)
        if preferred_path and preferred_path.split(".")[0] in self.fields:
            return preferred_path
        aliases = [
            field
            for field in self.fields
            if field.lower() in map(str.lower, ALIASES[target])
        ]
        return target if target in self.fields else next(iter(aliases), None)

    def transactions(self) -> list[tuple]:
        rows = []
        for record_number, record in enumerate(self.records, 1):
            raw_values = {
                target: _text(record, *path.split("."))
                for target, path in self.sources.items()
                if path
            }
            wallet, action, reserve = (
                raw_values.get(target, "unknown")
                for target in ("user", "action", "reserve")
            )
            ts = (
                parse_timestamp(raw_values["timestamp"])
                if "timestamp" in raw_values
                else self.received_at
            )
            if None not in (wallet, action, ts):
                rows.append(
                    (
                        self.file_id,
                        record_number,
                        wallet,
                        action,
                        reserve,
                        amount(raw_values.get("amount")),
                        ts,
                    )
                )
        return rows

    def summary(self) -> tuple:
        valid_rows = self.transactions()
        n_records = len(self.records)
        status = (
            self.shape
            if self.shape in ("malformed", "unsupported")
            else "loaded" if valid_rows else "empty"
        )
        wallets = {row[2] for row in valid_rows}
        amounts = [row[5] for row in valid_rows[:5]]
        return (
            self.file_id,
            status,
            n_records,
            len(self.fields),
            n_records - len(valid_rows),
            len(valid_rows),
            len(wallets),
            amounts,
        )


def exports(tables_dir: str) -> list[ExpectedExport]:
    return [ExpectedExport(row) for row in read_rows(tables_dir, "export_files")]


def expected_export_transactions(tables_dir: str) -> list[tuple]:
    return [row for export in exports(tables_dir) for row in export.transactions()]


def expected_wallet_registry(tables_dir: str) -> list[tuple]:
    transactions_by_wallet = {}
    for file_id, _, wallet, *_, ts in expected_export_transactions(tables_dir):
        transactions_by_wallet.setdefault(wallet, []).append((ts, file_id))
    return [
        (
            wallet,
            len(rows),
            len({file_id for _, file_id in rows}),
            min(rows)[0],
            max(rows)[0],
        )
        for wallet, rows in transactions_by_wallet.items()
    ]


def validate_message(payload: str | None) -> tuple:
    """Validate a message payload and return (status, wallet, action, reserve, amount, timestamp)."""
    record = parse_json_with_string_numbers(payload)
    wallet = _text(record, "userWallet")
    action = _text(record, "action")
    ts = parse_timestamp(_text(record, "timestamp"))
    error_checks = {
        "malformed": not isinstance(record, dict),
        "no_wallet": wallet is None,
        "no_action": action is None,
        "bad_time": ts is None,
    }
    for status, failed in error_checks.items():
        if failed:
            return status, None, None, None, None, None
    reserve = _text(record, "actionData", "assetSymbol")
    amount_text = _text(record, "actionData", "amount")
    return "ok", wallet, action, reserve, amount(amount_text), ts


def refused_messages(tables_dir: str) -> list[tuple]:
    messages = read_rows(tables_dir, "feed_messages")
    validation_results = [
        (message["msg_id"], message["payload"], validate_message(message["payload"])[0])
        for message in messages
    ]
    return [row for row in validation_results if row[2] != "ok"]


def expected_feed_transactions(tables_dir: str) -> list[tuple]:
    """Return each transaction's ID, latest valid message ID, five data columns and valid delivery count."""
    latest_by_txn, delivery_counts = {}, Counter()
    for message in sorted(
        read_rows(tables_dir, "feed_messages"),
        key=lambda m: (m["received_at"], m["msg_id"]),
    ):
        status, *columns = validate_message(message["payload"])
        if status == "ok":
            latest_by_txn[message["txn_id"]] = (message["msg_id"], *columns)
            delivery_counts[message["txn_id"]] += 1
    return [
        (txn_id, *latest, delivery_counts[txn_id])
        for txn_id, latest in latest_by_txn.items()
    ]


def expected_merged_transactions(tables_dir: str, history: list[tuple]) -> list[tuple]:
    """Upsert the feed into `history`, returning rows of ID, five data columns, merge outcome and source message ID."""
    merged = {row[0]: (*row, "kept", None) for row in history}
    for txn_id, msg_id, *columns, _ in expected_feed_transactions(tables_dir):
        merged[txn_id] = (
            txn_id,
            *columns,
            "replaced" if txn_id in merged else "inserted",
            msg_id,
        )
    return list(merged.values())


class ExpectedRun:
    """Expected report contents for one archived run."""

    def __init__(self, run_id: int, run_at: datetime, analysis: dict, lines: int):
        self.run_id = run_id
        self.run_at = run_at
        self.analysis = analysis
        self.lines = lines

    def _numbers(self, section: str) -> Counter:
        section_data = self.analysis.get(section)
        items = section_data.items() if isinstance(section_data, dict) else ()
        return Counter(
            {key: value for key, value in items if type(value) in (int, float)}
        )

    def values(self) -> dict[str, str]:
        def format_fixed(number: float, decimals: int) -> str:
            return "%.*f" % (decimals, number)

        def format_with_commas(number: float) -> str:
            return re.sub(r"(?<=\d)(?=(\d{3})+$)", ",", format_fixed(number, 0))

        stats, low, high = map(
            self._numbers, ("score_stats", "low_score_behavior", "high_score_behavior")
        )
        values = {
            "OVERVIEW_TOTAL_WALLETS": str(self.lines),
            "OVERVIEW_TXN_PERIOD": "Sample Data",
            "OVERVIEW_TOTAL_TXNS": "Not Calculated",
            "OVERVIEW_AVG_TXNS": "Not Calculated",
            "STATS_MEAN_SCORE": format_fixed(stats["mean"], 1),
            "STATS_MEDIAN_SCORE": format_fixed(stats["median"], 0),
            "STATS_STD_DEV": format_fixed(stats["std"], 1),
            "STATS_SCORE_RANGE": format_fixed(stats["min"], 0)
            + " - "
            + format_fixed(stats["max"], 0),
            "LOW_SCORE_AVG_LIQS": format_fixed(low["avg_liquidations"], 2),
            "LOW_SCORE_AVG_CONSEC_ACTIONS": format_fixed(
                100 * low["avg_consecutive_actions"], 1
            )
            + "%",
            "LOW_SCORE_AVG_SHORT_INTERVALS": format_fixed(
                100 * low["avg_very_short_intervals"], 1
            )
            + "%",
            "HIGH_SCORE_DEPOSIT_RATIO": format_with_commas(
                high["avg_deposit_to_borrow_ratio"]
            ),
            "HIGH_SCORE_REPAY_RATIO": format_with_commas(
                high["avg_repay_to_borrow_ratio"]
            ),
            "HIGH_SCORE_UNIQUE_RESERVES": format_fixed(high["avg_unique_reserves"], 1),
            "HIGH_SCORE_HEALTHY_PATTERNS": format_fixed(
                100 * high["avg_healthy_patterns"], 1
            )
            + "%",
        }
        for prefix, segment in (("LOW_SCORE", low), ("HIGH_SCORE", high)):
            values[f"{prefix}_COUNT"] = (
                format_fixed(segment["count"], 0) if "count" in segment else "N/A"
            )
            values[f"{prefix}_AVG_DAYS"] = format_fixed(segment["avg_days_active"], 1)
        return values

    def classes(self) -> dict[str, tuple[int, str, str]]:
        counts = {
            name: count
            for name, count in self._numbers("score_distribution").items()
            if type(count) is int
        }
        return {
            name: (
                counts[name],
                "%.1f%%" % (self.lines and counts[name] / self.lines * 100),
                classification,
            )
            for name, classification in zip(RANGE_NAMES, CLASSIFICATIONS, strict=True)
            if name in counts
        }

    def report(self, template: str) -> str:
        values = self.values() | {"GENERATED_ON": f"{self.run_at:%F %T}"}
        classes = self.classes()

        def render_table_row(row_match: re.Match) -> str:
            name = row_match[1].strip()
            label = row_match[2].strip()
            if "[TBF]" not in row_match[0] or name not in classes:
                return row_match[0]
            return "| %-11s | %-5s | %-10s | %-14s |" % (
                name,
                *classes[name][:2],
                label,
            )

        text = re.sub(
            r"\[(\w+)\]",
            lambda placeholder: values.get(placeholder[1], placeholder[0]),
            template,
        )
        return re.sub(
            r"(?m)^[^|\n]*\|([^|\n]*)(?:\|[^|\n]*){2}\|([^|\n]*).*$",
            render_table_row,
            text,
        )


def runs(tables_dir: str) -> list[ExpectedRun]:
    score_counts = Counter(row["run_id"] for row in read_rows(tables_dir, "run_scores"))
    valid_runs = []
    for row in read_rows(tables_dir, "score_runs"):
        try:
            analysis = json.loads(row["analysis_json"] or "")
        except ValueError:
            continue
        if isinstance(analysis, dict):
            valid_runs.append(
                ExpectedRun(
                    row["run_id"], row["run_at"], analysis, score_counts[row["run_id"]]
                )
            )
    return valid_runs

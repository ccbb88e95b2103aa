"""Edge case rows for every input table. All data, including the corrupted text, is synthetic."""

import json
from itertools import count

from tests.support.tables import DAY, T0, make_txn, utc

OVERFLOWING_NUMBER = "9" * 400
MARCH_START_SECONDS = 1_709_251_200

EDGE_CASE_WALLETS = [
    "",
    " ",
    " padded ",
    "a,b",
    'say "hi"',
    "back\\slash",
    "two\nlines",
    "dos\r\nline",
    "#hash",
    "wallet",
    "null",
    "～",
    "\U0001f600",
]
EDGE_CASE_AMOUNTS = [
    None,
    "",
    "abc",
    ".",
    "1.2.3",
    "12.",
    ".5",
    "-5e18",
    "+7",
    " 42 ",
    "0x10",
    "1,000",
    "٣",
    "5d",
    "NaN",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "   ",
    "0",
    "-1.5",
    " 1704067200.1234567 ",
    "000000000000000000000000000000000000000000001704067200",
    "1704067200.",
    "+1704067200",
    "1.7e9",
    "1704067200\n",
    "1704067200000",
    "9223372036",
    "9223372036.000001",
    "-9223372036.0000009",
    "9" * 60,
    "2024-02-29",
    "2023-02-29",
    "2024-1-1",
    "2024-03-10 02:30:00",
    "2024-03-10T02:30",
    "2024-03-10T24:00:00",
    "2024-03-10T23:59:60",
    "2024-03-10T02:30:00.9999999Z",
    "2024-03-10T02:30:00-03:30",
    "2024-03-10T02:30:00+05:75",
    "2024-03-10Z",
    "1677-09-21T00:12:44Z",
    "1677-09-21T00:12:43Z",
    "0000-01-01",
    "today",
]


def _build_transactions() -> list[dict]:
    txn_ids = count(1)

    def make_wallet_txns(wallet: str | None, *rows: tuple) -> list[dict]:
        return [make_txn(next(txn_ids), wallet, *row) for row in rows]

    loan_cycle = [
        ("deposit", MARCH_START_SECONDS),
        ("borrow", MARCH_START_SECONDS),
        ("repay", MARCH_START_SECONDS),
    ]
    duplicate_borrow_txns = make_wallet_txns("copied borrow", *loan_cycle)
    return [
        *make_wallet_txns("same second", *loan_cycle, *loan_cycle),
        *duplicate_borrow_txns,
        duplicate_borrow_txns[1],
        *make_wallet_txns(
            "flood",
            ("deposit", MARCH_START_SECONDS - 1),
            ("repay", MARCH_START_SECONDS + 1),
        ),
        *make_wallet_txns("flood", ("borrow", MARCH_START_SECONDS)) * 90,
        *make_wallet_txns(
            "gaps",
            *(
                ("borrow", MARCH_START_SECONDS + offset)
                for offset in (0, 299, 599, 900, 901)
            ),
        ),
        *make_wallet_txns(
            "before 1970",
            ("deposit", -9_223_372_036),
            ("borrow", -DAY - 1),
            ("repay", -1),
            ("borrow", 0),
        ),
        *make_wallet_txns(
            "far future",
            ("deposit", 9_223_372_036),
            ("deposit", 9_223_372_037),
            ("deposit", 2**62),
        ),
        *make_wallet_txns(
            "one overflow",
            *(
                ("deposit", T0 + i * DAY, OVERFLOWING_NUMBER if i == 7 else str(i))
                for i in range(9)
            ),
        ),
        *make_wallet_txns(
            "all overflow",
            *(
                (action, T0, OVERFLOWING_NUMBER)
                for action in ("deposit", "borrow", "repay") * 2
            ),
        ),
        *make_wallet_txns(
            "equal amounts",
            *(("repay", T0 + 7 * i, "100000000000000000") for i in range(41)),
        ),
        *make_wallet_txns(
            "no reserves",
            ("deposit", T0, "1", None),
            ("borrow", T0 + 8 * DAY, "1", None),
        ),
        *make_wallet_txns(
            "assets",
            *(
                ("deposit", MARCH_START_SECONDS, "5000", asset)
                for asset in ("", "ZERO", "MOST", "TOO MANY", "MINUS")
            ),
        ),
        *make_wallet_txns(
            "amounts",
            *(
                ("borrow", MARCH_START_SECONDS + i, amount)
                for i, amount in enumerate(EDGE_CASE_AMOUNTS)
            ),
        ),
        *make_wallet_txns(
            "sunk",
            *(
                ("liquidationcall", MARCH_START_SECONDS + i * 5 * DAY)
                for i in range(20)
            ),
        ),
        *(
            row
            for wallet in EDGE_CASE_WALLETS
            for row in make_wallet_txns(
                wallet,
                ("Deposit", MARCH_START_SECONDS),
                ("Deposit", MARCH_START_SECONDS + 1),
            )
        ),
        *make_wallet_txns(None, (None, None)),
        *make_wallet_txns(
            "rejected", (None, T0), ("deposit", None), ("deposit", -(2**63))
        ),
        make_txn(
            next(txn_ids), "no details", "", MARCH_START_SECONDS, action_data=None
        ),
    ]


def make_json_record(wallet="w", **overrides) -> str:
    """Build a JSON transaction string with a nested `actionData` object."""
    action_data = {"amount": "5", "assetSymbol": "DAI"}
    return json.dumps(
        {
            "userWallet": wallet,
            "timestamp": MARCH_START_SECONDS,
            "action": "deposit",
            "actionData": action_data,
        }
        | overrides
    )


EDGE_CASE_RECORDS = [
    make_json_record(),
    make_json_record(wallet=12),
    make_json_record(wallet=True, action=False),
    make_json_record(wallet='{"looks": "nested"}', action="[list]"),
    make_json_record(wallet="=both=", action='quote " and \\ and é and \U0001f600'),
    make_json_record(wallet={"id": "w"}),
    make_json_record(action=["deposit"]),
    make_json_record(timestamp=True),
    make_json_record(actionData='{"amount": "7"}'),
    make_json_record(actionData=[{"amount": "7"}]),
    make_json_record(actionData={"amount": {"value": 7}, "assetSymbol": 1.0}),
    make_json_record(
        USERWALLET="other", extra={"userWallet": "inner", "deep": [[1, {"a": None}]]}
    ),
    '{"userWallet": "w", "action": "repay", "timestamp": 1709251200.50, "actionData": {"amount": 1e21}}',
    '{"userWallet": -0, "action": 1.50E+3, "timestamp": 0, "actionData": {"amount": '
    + "7" * 1500
    + "}}",
    '{"userWallet": "first", "action": "a", "timestamp": 0, "userWallet": "last"}',
    '{"userWallet": "first", "action": "a", "timestamp": 0, "userWallet": null}',
    '\n\t {"user\\u0057allet" \n : "escaped key", "action": "", "timestamp": "2024-03-01"} \r\n',
    "{}",
]
MALFORMED_JSON = [
    None,
    "",
    " ",
    make_json_record()[:-1],
    f"[{make_json_record()}",
    make_json_record() + " x",
    make_json_record() + make_json_record(),
    f"{make_json_record()},{make_json_record()}",
    f"{make_json_record()},true]",
    f"[{make_json_record()},]",
    make_json_record().replace('"', "'"),
    "﻿" + make_json_record(),
    '{"userWallet": NaN}',
    '{"userWallet": 007}',
    '{"userWallet": "raw\ttab"}',
    '{"userWallet": "w", "ignored": "bad \\x escape"}',
    "{1: 2}",
]
EDGE_CASE_DOCUMENTS = [
    "null",
    "3",
    '"text"',
    "[]",
    f"[{', '.join(EDGE_CASE_RECORDS)}]",
    f"[1, null, [{make_json_record()}], {json.dumps(make_json_record())}, {make_json_record()}]",
    f'{{"data": [{make_json_record("data")}], "transactions": [{make_json_record("transactions")}]}}',
    f'{{"transactions": null, "data": [{make_json_record()}]}}',
    '{"data": "[]"}',
    f'{{"data": 1, "data": [{make_json_record()}]}}',
    f'{{"meta": {{"data": []}}, "zz": [{make_json_record("zz")}], "aa": [{make_json_record("aa")}]}}',
    f'{{"none": [], "rows": [{make_json_record()}]}}',
    f'{{"a": [1], "b": 1, "c": [], "a": 1, "b": [{make_json_record("b")}]}}',
    '[{"Action": "x", "TO": "t", "Time": 5}, {"from": "f", "to": "lower", "type": "y", "Time": 6, "TO": "u"}]',
    '[{"address": "alias", "user": "exact", "value": "1", "amount": "2", "token": "T", "reserve": null}]',
    '[{"user": "u", "amount": "9", "reserve": "R", "date": "2024-03-01"}, {"userWallet": "v", "actionData": null}]',
    '[{"unrelated": 1}]',
]


def _build_messages() -> list[dict]:
    payloads = [
        *EDGE_CASE_RECORDS,
        *MALFORMED_JSON,
        *EDGE_CASE_DOCUMENTS[:5],
        *(make_json_record(timestamp=timestamp) for timestamp in EDGE_CASE_TIMESTAMPS),
    ]
    rows = [(1000 + i, utc(2024, 2, 1), payload) for i, payload in enumerate(payloads)]
    rows += [
        (1, utc(2024, 1, 1), make_json_record("passing owner")),
        (1, utc(2024, 6, 1), make_json_record("tie loser")),
        (1, utc(2024, 6, 1), make_json_record("final owner", actionData=None)),
        (1, utc(2024, 3, 1), make_json_record("late but older")),
        (1, utc(2024, 6, 2), make_json_record(None)),
    ]
    return [
        {
            "msg_id": msg_id,
            "txn_id": txn_id,
            "received_at": received_at,
            "payload": payload,
        }
        for msg_id, (txn_id, received_at, payload) in enumerate(rows, 1)
    ]


EDGE_CASE_ANALYSES = [
    None,
    "",
    "[]",
    "{} trailing",
    '{"score_stats": {"mean": 1',
    "{}",
    '{"score_stats": [1], "score_distribution": "none", "low_score_behavior": null, "high_score_behavior": 3}',
    '{"score_stats": {"mean": 0.25, "median": 440.5, "std": NaN, "min": -0.4, "max": 1e3}}',
    '{"score_stats": {"mean": 0.35, "median": 441.5, "std": "12", "min": true, "max": null}}',
    '{"low_score_behavior": {"count": "3", "avg_liquidations": 2.675, "avg_consecutive_actions": NaN}}',
    '{"high_score_behavior": {"count": 2.5, "avg_deposit_to_borrow_ratio": 1.1579208923731619e69}}',
    '{"score_distribution": {"0-100": 1, "100-200": 1.0, "200-300": "1", "300-400": true, "400-500": 1234567}}',
    '{"score_distribution": {"0-100": 3, "800-900": -1, "200-700": 5, "900-1000": 1e2}}',
]

_SCORE_LINES = [
    (1, "gaps", 1000),
    (2, "gaps", 400),
    (2, "gaps", 149),
    (2, "gaps", -1),
    (3, "gaps", 1001),
    (9, "gaps", 850),
    (4, None, 500),
    (4, "", 0),
    (5, "", None),
    (99, "gaps", 700),
    *((12, f"filler {i}", 62 * i) for i in range(16)),
]

EDGE_CASE_ROWS_BY_TABLE = {
    "wallet_txns": _build_transactions(),
    "feed_messages": _build_messages(),
    "export_files": [
        {
            "file_id": i - 3,
            "file_name": "same name.json",
            "received_at": utc(2024, 3, 10, 5, 30, 0, i),
            "body": body,
        }
        for i, body in enumerate(
            [*EDGE_CASE_RECORDS, *MALFORMED_JSON, *EDGE_CASE_DOCUMENTS]
        )
    ],
    "protocol_events": [
        {
            "event_id": i,
            "protocol": f"protocol {i % 2}",
            "account": "same second",
            "address": "pool",
            "eventname": "repay",
            "amount_wei": EDGE_CASE_AMOUNTS[i % len(EDGE_CASE_AMOUNTS)],
            "block_time": block_time,
            "created_at": utc(2024, 3, 1),
        }
        for i, block_time in enumerate(
            [str(MARCH_START_SECONDS), *EDGE_CASE_TIMESTAMPS]
        )
    ],
    # Runs 1 to 6 have the same timestamp as the first borrow of wallet "gaps"; the rest match a later borrow.
    "score_runs": [
        {
            "run_id": run_id,
            "run_at": utc(2024, 3, 1, 0, 0 if run_id <= 6 else 15),
            "analysis_json": analysis_json,
        }
        for run_id, analysis_json in enumerate(EDGE_CASE_ANALYSES, 1)
    ],
    "run_scores": [
        {"run_id": run_id, "wallet": wallet, "filed_score": score}
        for run_id, wallet, score in _SCORE_LINES
    ],
    "reserve_assets": [
        {"asset_symbol": symbol, "unit_decimals": decimals}
        for symbol, decimals in (
            ("ZERO", 0),
            ("MOST", 36),
            ("TOO MANY", 37),
            ("MINUS", -1),
        )
    ],
    "loan_terms": [
        {
            "min_score": score,
            "rate_spread_bps": 1,
            "collateral_pct": None,
            "may_borrow": True,
        }
        for score in (-(2**40), 1000, 2**40)
    ],
    "report_templates": [
        {"template_name": "empty", "body": ""},
        {
            "template_name": "awkward/name",
            "body": "[[STATS_STD_DEV]]$1\\\r\nx| 0-100\t|[TBF]||\U0001f600 [LOW_SCORE_COUNT]\r\n|400-500||[TBF]||a|\n",
        },
    ],
}

"""Small input tables covering edge cases. All IDs, prices and malformed records are synthetic."""

import json
import math
import random
from datetime import date, timedelta

from tests.support import at

FIELDS = ("tx_id", "contract_id", "token_id", "ts", "price", "buyer")
PRICE = ["filled_price"]
BOTH = ["filled_price", "n_tx"]
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)
HIGH_VOLUME_DAY = at("2024-06-25")

VALID_TIMESTAMPS = [
    "2024-06-05 10:00:00",
    " 2024-06-05T10:00:00.5Z  ",
    "2024-06-06T03:30:00+05:30",
    "2024-06-05T23:59:59.999999-00:30",
    "2024-02-29 00:00:00",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2024-06-05",
    "2024-02-30 10:00:00",
    "2024-06-05 24:00:00",
    "1711111111",
    "2024-6-5 1:00:00",
]
VALID_PRICES = ["0.25", "2.5E-01", " 3 ", "+.5", "7.", "0", "0.250000000000000000"]
INVALID_PRICES = [
    None,
    " ",
    "abc",
    "NaN",
    "Infinity",
    "1e999",
    "-1",
    "1,25",
    "1f",
    "0x10",
    "\t1",
]
EDGE_CASE_PREDICTIONS = [None, math.nan, math.inf, 0.0, -1.0]


def _generate_trades(rng: random.Random) -> list[tuple]:
    rows = []

    def add_trade(
        contract, ts, price, delay=timedelta(seconds=30), token="any", buyer="any"
    ):
        token = (
            rng.choice(["1", "2", "3", "03", "", "9" * 78, None])
            if token == "any"
            else token
        )
        buyer = (
            rng.choice(["ann", "Ann", "bo", "cy", "", None])
            if buyer == "any"
            else buyer
        )
        rows.append(
            (
                f"tx{rng.getrandbits(40):x}",
                contract,
                token,
                ts,
                price,
                buyer,
                (ts or at("2024-06-03")) + delay,
            )
        )

    for offset in range(82):
        base_price = 2 + 0.5 * math.sin(2 * math.pi * offset / 7)
        for _ in range(rng.randint(1, 3)):
            delay = rng.choice(
                [TICK, HOUR, HOUR, 3 * HOUR, 9 * DAY if offset < 72 else TICK]
            )
            ts = at("2024-04-10") + offset * DAY + rng.randrange(24) * HOUR
            add_trade("steady", ts, base_price * rng.uniform(0.9, 1.1), delay)
    for contract in ("gappy", "Gappy", "", "\uff5e", "\U0001f600"):
        for offset in rng.sample(range(80), 14):
            add_trade(
                contract,
                at("2024-04-10 12:00") + offset * DAY,
                rng.choice([0.0, 0.125, 8.125, rng.uniform(1, 9)]),
            )
    for i in range(130):
        price = rng.choice([1.0, 1.0, 1.5, rng.uniform(1, 2), rng.uniform(1, 2)]) * (
            300 if i < 3 else 1
        )
        add_trade(
            "crowded",
            HIGH_VOLUME_DAY + rng.randrange(5) * HOUR,
            price,
            token="1" if i % 4 else "any",
        )
    for offset in range(0, 45, 3):
        add_trade("flat", at("2024-05-10") + offset * DAY, 0.1)
        add_trade(
            "flat",
            at("2024-05-11") + offset * DAY - TICK,
            0.1,
            HOUR + TICK * (offset % 2),
        )
        add_trade("free", at("2024-05-10 08:00") + offset * DAY, 0.0)
    for token, sale_date, resale_date in (
        ("1", "2024-05-06", "2024-05-13"),
        ("2", "2024-06-03", "2024-06-10"),
    ):
        add_trade("unlinked", at(sale_date), 2.0, token=token)
        add_trade("unlinked", at(resale_date), 3.0, token=token)
    add_trade("single", at("2024-05-31 23:59:59.999999"), 4.0)
    add_trade("young", at("2024-06-24"), 4.0)
    add_trade("young", at("2024-06-29 10:00"), 5.0, delay=-20 * DAY)
    add_trade("new_today", at("2024-06-30"), 1.0)
    add_trade("future", at("2024-07-03 09:00"), 1.0, delay=-30 * DAY)
    for price in (None, math.nan, math.inf, -math.inf, -1.0):
        add_trade("steady", at("2024-06-03 10:00"), price)
    add_trade(None, at("2024-06-03 10:00"), 1.0)
    add_trade("steady", None, 1.0)
    rows += rng.sample(rows, 30) + [rows[200]] * 40
    rng.shuffle(rows)
    return rows


def _generate_raw_records(rng: random.Random, trades: list[tuple]) -> list[tuple]:
    records = []
    for tx_id, contract, token, ts, price, buyer, _ in rng.sample(
        [row for row in trades if row[3]], 24
    ):
        restated = rng.choice([(ts, price), (ts, price), (ts, 9.5), (ts + DAY, price)])
        records.append(
            (tx_id, contract, token, restated[0].isoformat(), repr(restated[1]), buyer)
        )
    future_trade = next(row for row in trades if row[1] == "future")
    records.append((future_trade[0], "future", None, VALID_TIMESTAMPS[0], "1", None))
    ts_price_pairs = [
        (raw_ts, rng.choice(VALID_PRICES))
        for raw_ts in VALID_TIMESTAMPS + INVALID_TIMESTAMPS
    ]
    ts_price_pairs += [
        (rng.choice(VALID_TIMESTAMPS), price) for price in VALID_PRICES + INVALID_PRICES
    ]
    for raw_ts, price in ts_price_pairs:
        buyer = rng.choice(["ann", ' a "quoted", name ', "back\\slash", "Жук", None])
        records.append(
            (
                f"new{rng.randrange(20)}",
                " steady",
                rng.choice(["007", "", None]),
                raw_ts,
                price,
                buyer,
            )
        )
    records += [
        (None, "c", "1", VALID_TIMESTAMPS[0], "1", "bo"),
        (" ", None, "1", None, None, "bo"),
    ]
    records.append(("x", "", "1", VALID_TIMESTAMPS[0], "1", "bo"))
    return records + rng.choices(records, k=15)


def _generate_csv_lines(records: list[tuple]) -> list[tuple]:
    def to_csv_line(record: tuple, quote_all: bool) -> str:
        cells = [cell or "" for cell in record]
        return ",".join(
            '"' + c.replace('"', '""') + '"' if quote_all or set(c) & set('",') else c
            for c in cells
        )

    lines = [
        ("a.csv", to_csv_line(FIELDS, False)),
        ("b.csv", to_csv_line(FIELDS, True)),
    ]
    lines += [
        ("ab"[i % 2] + ".csv", to_csv_line(record, i % 2))
        for i, record in enumerate(records)
    ]
    valid_line = to_csv_line(("cut", "c", "1", VALID_TIMESTAMPS[0], "1", "bo"), True)
    malformed = [
        "",
        "  ",
        "export failed",
        ",,,,,",
        valid_line[:-2],
        valid_line[:-5],
        valid_line + ",",
        valid_line + ",extra",
    ]
    return [
        (i, *row)
        for i, row in enumerate(lines + [("b.csv", text) for text in malformed])
    ]


def _generate_messages(rng: random.Random, records: list[tuple]) -> list[tuple]:
    payloads = [
        None,
        "",
        "[]",
        "null",
        "7",
        "{}",
        '{"heartbeat":true}',
        "timeout",
        "{'tx_id':'x'}",
    ]
    for record in records:
        fields = [
            (name, value)
            for name, value in zip(FIELDS, record)
            if value is not None or rng.random() < 0.5
        ]
        message = dict(
            rng.sample(fields, len(fields)), meta={"price": 99, "memo": "ñ}" * 50}
        )
        payloads.append(json.dumps(message, ensure_ascii=rng.random() < 0.5))
    valid_json = (
        '{"tx_id":"num","contract_id":"c","ts":"2024-06-05 10:00:00","price":2.5E-1}'
    )
    payloads += [
        f" {valid_json} ",
        valid_json[:-1],
        valid_json + " junk",
        valid_json + valid_json,
        f"[{valid_json}]",
    ]
    payloads.append(valid_json.replace("2.5E-1", "1e999"))
    message_ids = rng.sample(range(len(payloads)), len(payloads))
    return [
        (message_id, at("2024-06-07") + rng.randrange(9) * HOUR, text)
        for message_id, text in zip(message_ids, payloads)
    ]


def _forecasts(rng: random.Random) -> list[tuple]:
    contracts = ("steady", "gappy", "flat", "free", "unknown")
    targets = [
        (contract, date(2024, 5, 20) + offset * DAY)
        for contract in contracts
        for offset in range(43)
    ]
    rows = []
    for contract, day in targets + [("crowded", date(2024, 6, 25))] * 20:
        for model in rng.choices(["a", "B", "c"], k=3):
            cutoff = rng.choice([day] * 8 + [day - DAY, day + DAY, None])
            predicted = (
                rng.uniform(0.3, 5)
                if rng.random() < 0.85
                else rng.choice(EDGE_CASE_PREDICTIONS)
            )
            issued_at = at(str(day)) + rng.choice([-30, -2, 0, 0, 1, 2, 12, 24]) * HOUR
            issued_at += timedelta(seconds=rng.choice([0, 30]))
            rows.append((len(rows), contract, day, model, cutoff, predicted, issued_at))
    return rows + rng.sample(rows, 20)


def _generate_models(rng: random.Random) -> list[tuple]:
    def generate_weights(hidden_units: int, features: list) -> list:
        return [
            rng.uniform(-0.8, 0.8)
            for _ in range(
                4 * hidden_units * (len(features) + hidden_units + 1) + hidden_units + 1
            )
        ]

    valid_specs = [
        (None, "2024-05-20", 7, 2, PRICE),
        (None, "2024-05-20", 7, 3, PRICE),
        (None, "2024-06-02", 3, 2, PRICE),
        (None, "2024-05-25", 20, 2, BOTH),
        (None, "2024-06-15", 7, 2, BOTH),
        ("steady", "2024-05-01", 7, 2, PRICE),
        ("steady", "2024-06-10", 3, 1, PRICE),
        ("steady", "2024-06-10", 1, 4, PRICE),
        ("steady", "2024-06-20", 7, 2, BOTH),
        ("steady", "2024-07-01", 7, 2, PRICE),
        ("flat", "2024-05-15", 2, 2, PRICE),
        ("flat", "2024-06-05", 30, 2, PRICE),
        ("single", "2024-05-31", 1, 2, PRICE),
        ("single", "2024-06-28", 1, 2, PRICE),
        ("gappy", "2024-06-01", 2**31 - 1, 2, PRICE),
        ("unknown", "2024-06-01", 1, 2, PRICE),
    ]
    rows = [(*spec, generate_weights(*spec[3:])) for spec in valid_specs]
    weights = generate_weights(2, PRICE)
    invalid_specs = [
        (0, 2, PRICE, weights),
        (7, None, PRICE, weights),
        (7, 2, None, weights),
        (7, 2, [], weights),
        (7, 2, [None], weights),
    ]
    invalid_specs += [
        (7, 2, BOTH[::-1], weights),
        (7, 2, PRICE, None),
        (7, 2, PRICE, weights[1:]),
        (7, 2**31 - 1, PRICE, weights),
    ]
    invalid_specs += [
        (7, 2, PRICE, [*weights[1:], value]) for value in (None, math.nan, -math.inf)
    ]
    rows += [
        (contract, "2024-06-12", *spec)
        for contract in (None, "steady")
        for spec in invalid_specs
    ]
    return [
        (n, c, date.fromisoformat(cutoff), *rest, at("2024-06-01"))
        for n, (c, cutoff, *rest) in enumerate(rows)
    ]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    trades = _generate_trades(rng)
    records = _generate_raw_records(rng, trades)
    contracts = sorted({row[1] for row in trades} - {None, "young"}) + ["never_traded"]
    ask_prices = [1.5, 2.0, 0.0, 1e12, -1.0, math.nan, None]
    listings = [
        (
            n,
            rng.choice(["crowded", "crowded", "steady", "young"]),
            None,
            HIGH_VOLUME_DAY + rng.randrange(-3, 4) * HOUR,
            ask,
        )
        for n, ask in enumerate(ask_prices * 8)
    ]
    return {
        "token_trades": trades,
        "raw_trades": [(i, *record) for i, record in enumerate(records)],
        "export_lines": _generate_csv_lines(records),
        "trade_messages": _generate_messages(rng, records),
        "token_contracts": [
            (
                contract,
                rng.choice(["Tïtle", None]),
                rng.choice(["image", "unknown", None]),
                currency,
                None,
                None,
            )
            for contract, currency in zip(contracts, ["AAA", "AAA", "BBB", None] * 9)
        ],
        "minted_tokens": [
            (contract, token, None)
            for contract in contracts
            for token in ("1", "1", "2", "", "unsold")
        ],
        "token_listings": listings + listings[:9],
        "watchlist_entries": [
            (n, rng.choice(["ann", "bo", "cy", "di", "ed"]), contract, at("2024-07-05"))
            for n, contract in enumerate(
                [*contracts[2:], "young", "STEADY", " steady", None] * 2
                + ["crowded"] * 12
            )
        ],
        "forecast_log": _forecasts(rng),
        "stored_models": _generate_models(rng),
        "backtest_cutoffs": [
            (date(2024, *day),) for day in ((1, 1), (4, 14), (5, 31), (6, 25), (7, 10))
        ],
    }

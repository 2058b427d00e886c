"""Small test ledgers. All wallets, hashes and malformed lines are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ledgerweave import TransferGraph
from ledgerweave.sources.tables import SCHEMAS, table_path

START = datetime(2024, 3, 1, tzinfo=timezone.utc)
ARROW_TYPES = {
    "long": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# A small acyclic graph with known results. Transfers are (src, dst, amount, fee).
SAMPLE_WALLETS = [
    (1, "A"),
    (2, "B"),
    (3, "C"),
    (4, "D"),
    (5, "E"),
    (6, "F"),
    (7, "J"),
    (8, "I"),
]
SAMPLE_TRANSFERS = [
    (1, 4, 3, 0.01),
    (1, 3, 12, 0.05),
    (4, 3, 2, 0.18),
    (4, 6, 20, 0.007),
    (3, 5, 6, 0.023),
    (5, 6, 5, 0.12),
    (6, 8, 10, 0.19),
    (2, 7, 10, 0.005),
]


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    fields = [
        (name, ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    records = [dict(zip(dict(fields), row)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame using a DDL schema or table name. Missing trailing fields are null."""
    return spark.createDataFrame(make_arrow_table(SCHEMAS.get(schema, schema), rows))


def make_graph(
    spark: SparkSession, transfers: Iterable, wallets: Iterable = ()
) -> TransferGraph:
    return TransferGraph(
        make_df(spark, "wallets", wallets), make_df(spark, "transfers", transfers)
    )


def write_ledger(data_dir: Path, tables: dict[str, list]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def deliver(data_dir: Path, name: str, rows: Iterable[Sequence]) -> None:
    """Atomically add a Parquet part file to a table directory."""
    table_dir = Path(table_path(str(data_dir), name))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(SCHEMAS[name], rows), table_dir / "_incoming")
    (table_dir / "_incoming").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    )


def read_rows(data_dir: str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(table_path(data_dir, name)).to_pylist()
    ]


def make_path_edges(ids: Sequence[int]) -> list[tuple[int, int]]:
    return list(zip(ids, ids[1:]))


def make_cycle_edges(ids: Sequence[int]) -> list[tuple[int, int]]:
    return make_path_edges([*ids, ids[0]])


def make_edge_case_tables() -> dict[str, list]:
    """Build tables with a hub, clusters, paths, cycles, ties, nulls, duplicates and extreme IDs."""
    rng = random.Random(7)
    feed = _make_edge_case_feed(rng)
    feed_duplicates = [
        (src, dst, None, fee, tx, None) for src, dst, _, fee, tx, *_ in feed[:6]
    ]
    wallets = [(id_, f"0xAb{id_}") for id_ in [*range(95), -4, 2**40, 900, 901]]
    wallets += [
        (3, "0xAb3"),
        (4, "0xAA4"),
        (5, None),
        (902, None),
        (903, ""),
        (904, "  "),
    ]
    wallets += [
        (905, " 0XAB6 "),
        (905, "0xab7"),
        (906, "0xAb8"),
        (907, "0xÄb9"),
        (908, "0xäb9"),
    ]
    pairs = [(1, 30), (1, 30), (1, 1), (1, 900), (2, 85), (70, 77), (77, 70), (1, 5000)]
    requests = [(f"0xAb{src}", f"0xAb{dst}") for src, dst in pairs]
    requests += [("0xab1", "0xAb2"), (None, "0xAb2"), ("", "0xAb4")]
    addresses = [
        "0xAb1",
        "0xAb1",
        "0xAb4",
        "0xAb8",
        "0xAb70",
        "0xAb900",
        "0xab2",
        "unknown",
        None,
    ]
    updates = [
        (1, "0xNew", False, timestamp_at(60)),
        (1, "0xOld", False, timestamp_at(0)),
        (2, "0xTieLoses", False, timestamp_at(0)),
        (2, None, False, timestamp_at(0)),
        (3, "0xAb3", True, timestamp_at(0)),
        (950, "0xGone", True, timestamp_at(0)),
        (951, "0xBack", True, timestamp_at(0)),
        (951, "0xBack", False, timestamp_at(9)),
    ]
    return {
        "wallets": wallets,
        "transfers": _make_edge_case_transfers(rng)
        + feed_duplicates
        + feed_duplicates[:2],
        "transfer_feed": feed,
        "wallet_updates": [(index, *update) for index, update in enumerate(updates)],
        "wallet_tags": [
            (id_, rng.choice(["bot", "miner", None])) for id_ in [*range(60)] * 2
        ],
        "route_requests": [(index, *pair) for index, pair in enumerate(requests)],
        "address_lookups": list(enumerate(addresses)),
        "watchlist": list(enumerate(addresses)),
        **_make_edge_case_export(rng),
    }


def _random_amount_and_fee(rng: random.Random) -> tuple:
    amount = rng.choice([None, 0.0, -2.0, 1.0, 1.0, 2.0, 2.0, rng.random() * 3])
    return amount, rng.choice([None, 0.0, -1.0, 0.25, 0.25, 0.5, 0.5, rng.random()])


def _make_edge_case_transfers(rng: random.Random) -> list[tuple]:
    edges = [(id_, 33) for id_ in range(60)] * 2 + [
        (33, id_) for id_ in range(0, 60, 7)
    ]
    for base_id in range(0, 48, 8):
        edges += [
            (base_id + rng.randrange(10), base_id + rng.randrange(10))
            for _ in range(28)
        ]
    edges += make_path_edges([2, 88, 81, 86, 83, 84, 85]) + make_cycle_edges(
        [62, 60, 64, 61, 63]
    )
    edges += [
        (66, 67),
        (68, 68),
        (-4, 2**40),
        (2**40, 2**62),
        (2**62, -4),
        (500, 501),
        (501, 500),
    ]
    assets = ["COIN", "COIN", "0xToken", "0xtoken", "unknown", None]
    rows = [
        (*edge, *_random_amount_and_fee(rng), f"0xs{index // 2}", rng.choice(assets))
        for index, edge in enumerate(edges)
    ]
    rows += [
        (*edge, 1.0, 0.0, "0xfree", "COIN") for edge in make_cycle_edges([70, 72, 71])
    ]
    rows += [
        (*edge, 1.0, 0.5, "0xpaid", "COIN")
        for edge in make_path_edges([71, 73, 74, 75, 76, 77])
    ]
    return rows + rows[::9]


def _make_edge_case_feed(rng: random.Random) -> list[tuple]:
    events = []
    for _ in range(260):
        dst = 33 if rng.random() < 0.33 else rng.randrange(14)
        seconds = rng.randrange(6) * 86_400 + rng.randrange(-12, 12) * 300
        events.append((rng.randrange(14), dst, seconds))
    events += [
        (66, 500, 0),
        (500, 62, 10),
        (700, 701, 20),
        (702, 702, 30),
        (701, -9, 9),
    ]
    events += [(710, 711, 0), (711, 710, 0), (711, 710, 3600), (711, 710, 3600.000001)]
    events += [
        (720, 721, seconds) for seconds in (0, 600, 1200, 1800.000001, 1801, 1801)
    ]
    rows = []
    for index, (src, dst, seconds) in enumerate(events):
        delay = rng.choice([1, 1, 1, 3600, 3600.000001, 200_000])
        asset = rng.choice(["COIN", "COIN", "unknown", None])
        timestamps = timestamp_at(seconds), timestamp_at(seconds + delay)
        rows.append(
            (src, dst, *_random_amount_and_fee(rng), f"0xf{index}", asset, *timestamps)
        )
    rows += rows[::5]
    rng.shuffle(rows)
    return rows


def _make_edge_case_export(rng: random.Random) -> dict[str, list]:
    edges = make_path_edges([1, 2, 3, 30]) + [
        (rng.randrange(12), rng.randrange(12)) for _ in range(40)
    ]
    wallet_files = {
        "good.tsv": [f"{id_}\t0xAb{id_}" for id_ in [*range(11), *range(20, 41)]],
        "007": [
            '+7\t"0xQuoted\textra',
            "007\t 0xPadded ",
            "-9223372036854775808\t0xLeast",
        ],
        "a b=c%.tsv": [" 12 \xa0 0xSpaced\u3000", "13\t\t0xDoubled", "14\x85\t0xBreak"],
        "bad.tsv": [
            "id\taddress",
            "",
            "",
            "5",
            "5\t",
            "7.0\tx",
            "9223372036854775808\tx",
            "\u200b8\tx",
        ],
    }
    transfer_files = {
        "good.tsv": [
            f"{src}\t{dst}\t{dst}\t{rng.random()}\t0xh\tCOIN" for src, dst in edges
        ],
        "unusual.tsv": ["+1\t002\t1.2E-03\t-1\t0xh", '2\t99\t.5\t5.\t"0xh\t\tmore'] * 2,
        "spaced.tsv": ["3  4 1 0.5 0xh COIN ", "4\t5\t1\t0.5\t0xh"],
        "bad.tsv": [
            *["", "1\tx", "1\t2\t3\t0.5", "\u0661\t2\t1\t1\t0xh"],
            *[
                f"1\t2\t{amount}\t1\t0xh"
                for amount in ("NaN", "Infinity", "1 ", ".", "1,5")
            ],
            *[f"1\t2\t1\t{fee}\t0xh" for fee in ("1e999", "1d", "0x1p3")],
        ],
    }
    return {
        table: [(name, line) for name, lines in files.items() for line in lines]
        for table, files in (
            ("wallet_lines", wallet_files),
            ("transfer_lines", transfer_files),
        )
    }

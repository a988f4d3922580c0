"""Small synthetic test tables, including deliberately malformed text. Contains no real user feedback."""

import datetime
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tacit.sources import tables

SCHEMAS = tables.SCHEMAS | {
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp",
    "lineitem": "l_orderkey bigint, l_partkey bigint",
    "events": "event_id bigint, ts timestamp, user_id bigint, value double, props string",
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}

DAY = 86_400
USERS = [-(2**63), -7, 0, 2**63 - 1, *range(1, 57)]
ITEMS = [-(2**62), 0, 2**62, *range(3, 40)]
CRAWLER, HOT_ITEM = 5, 9

MALFORMED_RATING_LINES = [
    "",
    " \t ",
    "user item rating time",
    "\t1 3 4 5",
    "  +007   003 \t 3.5e0  -12 ",
    "1 3",
    "1 4 NaN 5",
    "1 5 4,5 5",
    "1 6 .5 2024-01-01",
    "1 7 5. 9223372036854775808",
    "9223372036854775808 3 4 5",
    "1\N{NO-BREAK SPACE}3 4 5",
    "\N{BYTE ORDER MARK}1 3 4 5",
    "\N{FULLWIDTH DIGIT ONE} 3 4 5",
    "1 3x 4 5",
    "1.0 3 4 5",
    "1,3,4,5",
    "1 8 4 5\u2028",
    "1\x0b9\x0c4\r5 pasted text " + "x " * 500,
]
PROPS_JSON_SAMPLES = [
    '{"k": 1}',
    ' { "a" : {"k": 9}, "k" : -2 } ',
    '{"k": 9223372036854775807}',
    '{"k": 9223372036854775808}',
    '{"k": 1.0}',
    '{"k": 1e2}',
    '{"k": "3"}',
    '{"K": 3}',
    '{"k": null}',
    '{"k": true}',
    '{"k": [4]}',
    '{"k": {"k": 4}}',
    '{"a": {"k": 9}}',
    '[{"k": 5}]',
    "{'k': 5}",
    '{"k": 5',
    '{"k": 5, "a": }',
    '{"k": 5} trailing',
    '{"k": 5}}',
    '{"k": 5},{"k": 6}',
    '{"k": 05}',
    '{"k":1}],"sealed":true}',
    '{"k":1}],"seal":""}',
    "7",
    "",
    None,
]
RESULT_CSV_SAMPLES = [
    "factors,hr_at_k,final_loss,alpha,w0\n4,0.1,inf,0,1\n\n8,,12.5,1e999,2\nfactors,hr_at_k,final_loss,alpha,w0\n8,0.",
    "runtime_seconds,protocol,factors,factors,max_iter\r\n1.5,online,+04,9,3\r\n1.5,online,+04,9,3\r\n2,,4.0,9,x\r\n",
    "row_limit,ndcg_at_k,top_k\n99999999999,.5,99999999999\n 1,1 ,1\n",
    "factors,hr_at_k\n",
    "factors\n\n7\n",
    "",
]


def write_table(path, table_name, rows):
    """Write tuples as a Parquet file with the named table's schema."""
    schema = pa.schema(
        (field.split()[0], ARROW_TYPES[field.split()[1]])
        for field in SCHEMAS[table_name].split(", ")
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )
    return str(path)


def write_dataset(data_dir, rows_by_table):
    for table_name, rows in rows_by_table.items():
        write_table(data_dir / f"{table_name}.parquet", table_name, rows)
    return str(data_dir)


def generate_edge_case_tables():
    """Generate all tables with nulls, NaNs, duplicates, ties, extreme IDs, a crawler and a hot item (1/3 of rows)."""
    rng = random.Random(7)

    def maybe_corrupt(value, *replacements):
        return rng.choice(replacements) if rng.random() < 0.04 else value

    def generate_event(users, items, start_ts, days):
        item = HOT_ITEM if rng.random() < 1 / 3 else rng.choice(items)
        ts = start_ts + rng.randrange(days * 4) * (DAY // 4)
        return (
            maybe_corrupt(rng.choice(users), None),
            maybe_corrupt(item, None),
            maybe_corrupt(3.0, None, math.nan),
            ts,
        )

    history = [generate_event(USERS[:50], ITEMS[:34], -2 * DAY, 9) for _ in range(700)]
    history = [(*row[:3], maybe_corrupt(row[3], None, 0)) for row in history] + [
        (CRAWLER, i, 1.0, 5) for i in ITEMS[:34]
    ]
    live_events = [generate_event(USERS, ITEMS, 8 * DAY, 3) for _ in range(150)] + [
        (CRAWLER, ITEMS[34], 2.0, 9 * DAY)
    ]
    live_events = [
        (
            900 - n,
            *fields,
            maybe_corrupt(received_ts - rng.choice([0, 3600, 3601]), None),
            received_ts,
        )
        for n, (*fields, received_ts) in enumerate(live_events)
    ]
    requests = [
        (
            n,
            maybe_corrupt(rng.choice([3, *rng.sample(USERS, 2)]), None),
            rng.choice([None, -1, 0, 1, 3, 100]),
            live_events[n][5],
        )
        for n in range(120)
    ]
    lines = ["\t".join(map(str, row)) for row in history] + MALFORMED_RATING_LINES
    timestamps = [
        None,
        datetime.datetime(1969, 12, 31, 23, 59, 59, 500_000),
        datetime.datetime(2024, 3, 10, 2, 30, 0, 9),
    ]
    file_names = ["notes.txt", "a.CSV", "experiment_results.csv"]
    file_names += [
        f"{s}_sweep_{p}.csv"
        for s in ("k", "iteration", "scalability")
        for p in ("offline", "online")
    ]
    runs = _generate_trial_runs(rng)
    losses = [None, math.nan, math.inf, -math.inf, 1.0, 1.0, 2.0, 3.0, 4.0]
    iterations = [1, 2, 3, 65_535, 65_536, 65_537, 400_000, 2**31 - 1]
    return {
        "rating_events": [(3 * n, *row) for n, row in enumerate(history)],
        "rating_lines": list(enumerate(lines)),
        "live_events": live_events + rng.sample(live_events, 20),
        "user_vectors": _vectors(rng, USERS[:45] + USERS[50:54]),
        "item_vectors": _vectors(rng, ITEMS[:31] + ITEMS[34:36]),
        "rec_requests": requests + rng.sample(requests, 15),
        "trial_configs": [],
        "trial_runs": runs + rng.sample(runs, 40),
        "training_log": [
            (n, rng.randrange(9), rng.choice(iterations), rng.choice(losses))
            for n in range(120)
        ],
        "result_files": [
            (
                n,
                rng.randrange(5),
                rng.choice(file_names),
                rng.choice(RESULT_CSV_SAMPLES),
            )
            for n in range(70)
        ],
        "orders": [
            (n, maybe_corrupt(n % 9, None), rng.choice(timestamps)) for n in range(40)
        ],
        "lineitem": [
            (rng.randrange(45), maybe_corrupt(rng.randrange(12), None))
            for _ in range(200)
        ],
        "events": [
            (
                n // 2,
                timestamps[n % 3],
                maybe_corrupt(n, None),
                maybe_corrupt(1.5, None),
                PROPS_JSON_SAMPLES[n // 3],
            )
            for n in range(78)
        ],
    }


def _vectors(rng, ids):
    """Generate random vectors, including zero vectors, one with boundary values, and duplicates that tie on score."""
    vectors = [
        [rng.gauss(0, scale) for _ in range(12)]
        for scale in rng.choices([0.05, 0.3, 0.6], k=len(ids))
    ]
    vectors[1] = vectors[20] = [0.0] * 12
    vectors[4] = [10.0, -10.0] * 6
    vectors[7] = vectors[15] = vectors[25] = vectors[6]
    return list(zip(ids, vectors))


def _generate_trial_runs(rng):
    def generate_metric():
        return (
            rng.choice([None, math.nan, math.inf, -0.0])
            if rng.random() < 0.1
            else float(rng.randrange(8))
        )

    rows = []
    for run_id in range(500):
        sweep = rng.choice(
            ["grid"] * 6
            + ["Grid", "", "factors", "alpha", "w0", "max_iter", "row_limit"]
        )
        protocol = rng.choice(["offline", "online", "Online"])
        params = (
            rng.choice([4, 8, 5]),
            rng.choice([3, 5]),
            0.1,
            rng.choice([0.5, 1.0]),
            rng.choice([0.0, 0.5]),
            10,
        )
        optional_params = (
            rng.choice([None, 4.0]),
            None,
            rng.choice([None, 0, 100, 1_000]),
        )
        hit_rate = generate_metric()
        loss = generate_metric()
        # Correlate runtime with quality so that many runs are Pareto-optimal.
        runtime = 9 + (hit_rate or 0) - (loss or 0) + rng.randrange(2)
        metrics = 1, 1, 1, 1, loss, hit_rate, generate_metric(), runtime
        rows.append(
            (
                run_id,
                rng.choice([1, 1, 2, 3]),
                sweep,
                protocol,
                *params,
                *optional_params,
                *metrics,
                run_id % 7,
            )
        )
    return rows

"""Small test datasets. All data is synthetic, including the deliberately corrupted AUT text."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from statefold.model import Lts
from statefold.queries.inputs import SCHEMAS
from tests.support import plain

ALL_SCHEMAS = SCHEMAS | {
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string",
    "customer": "c_custkey bigint",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderstatus string",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_returnflag string",
    "part": "p_partkey bigint",
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

EDGE_CASE_LABELS = [
    "",
    " a",
    "A",
    "dead",
    "destroy",
    'f("x","y")',
    "a,",
    "\xe9",
    "e\u0301",
    "\uff5e",
    "\U0001f600",
    "Tau",
]

EDGE_CASE_FILES = [
    ["des (0,0,3)"],
    [
        '(1,"b",0)',
        "",
        " \t",
        " des ( 1 , 99 , 02 ) ",
        "( 0 , go on , 1 )",
        "(0,,0)",
        '(1,"b",0)',
    ],
    ["des (0,2,3)", '(0,"des (0,1,2)",1)', '(1,"dead",1)'],
    ["des (0,1,1)", '(0,"a",0)'],
    ['(0,"a",1)'],
    ["des (0,1,2)", "des (0,1,2)", '(0,"a",1)'],
    ["des (0,1,2)", '(0,"a",1', '(-1,"a",1)', '(0,"a",99999999999999999999)'],
    ["des (0,2,2)", '(2,"a",2)', '(2,"a",2)', '(0,"a",9223372036854775807)'],
    ["des (2,0,2)"],
    ["des (0,0,0)"],
    ["des (0,9223372036854775808,2)"],
    [""],
]


def make_arrow_table(rows, schema):
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[type_name])
            for name, type_name in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark, rows, schema):
    """Create a DataFrame from ``rows``; ``schema`` is a DDL string or a table name."""
    return spark.createDataFrame(
        make_arrow_table(rows, ALL_SCHEMAS.get(schema, schema))
    )


def make_lts(spark, states, edges, initial=(0,)):
    rows = [(state, state in initial) for state in states]
    return Lts(
        frame(spark, rows, "state bigint, is_initial boolean"),
        frame(spark, edges, "transitions"),
    )


def random_edges(rng, n_states, labels, density=1.5):
    count = rng.randint(0, int(2 * density * n_states))
    return [
        (rng.randrange(n_states), rng.choice(labels), rng.randrange(n_states))
        for _ in range(count)
    ]


def random_graphs(seed, count, labels, size=6):
    """Yield ``(states, edges)`` for small graphs with disjoint states, so that one Spark run covers them all."""
    rng = random.Random(seed)
    for offset in range(0, count * size, size):
        edges = random_edges(rng, size, labels, density=1)
        yield range(offset, offset + size), [
            (offset + src, label, offset + dst) for src, label, dst in edges
        ]


def number_lines(files):
    return [
        (file_id, line_no, text)
        for file_id, lines in enumerate(files)
        for line_no, text in enumerate(lines, 1)
    ]


def make_aut_lines(n_states, edges, initial=0):
    return [
        f"des ({initial},{len(edges)},{n_states})",
        *(f'({src},"{label}",{dst})' for src, label, dst in edges),
    ]


def write_data_folder(folder, tables):
    """Write ``tables`` to ``folder`` as Parquet files. Omitted tables are written empty."""
    Path(folder).mkdir(exist_ok=True)
    for name, schema in ALL_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            Path(folder, f"{name}.parquet"),
        )
    return folder


def make_edge_case_tables(seed=1):
    """Generate a small version of every table, with nulls, duplicates, ties, unknown ids and edge-case labels."""
    rng = random.Random(seed)
    return (
        make_library_tables(rng) | _make_system_tables(rng) | _make_business_tables(rng)
    )


def _random_timestamp(rng):
    return datetime(2025, 3, 9) + timedelta(
        days=rng.choice([0, 7, 16, 21]), minutes=rng.choice([0, 0, 59, 150])
    )


def make_library_tables(rng, n_families=8):
    """Generate the AUT library tables.

    They hold the edge-case files and, per family, a random model, an unfolded copy and a copy missing one edge.
    """
    files = list(EDGE_CASE_FILES)
    for _ in range(n_families):
        edges = random_edges(
            rng, 4, ["a", "a", "b", "tau", rng.choice(EDGE_CASE_LABELS)]
        )
        unfolded = [
            (src + offset, label, dst + rng.choice([0, 4]))
            for src, label, dst in edges
            for offset in (0, 4)
        ]
        files += [
            make_aut_lines(4, edges),
            make_aut_lines(9, unfolded, initial=4),
            make_aut_lines(4, edges[1:]),
        ]
    ids = range(len(files) + 2)
    pairs = [(file_id, file_id + rng.choice([-1, 0, 1, 2])) for file_id in ids] + [
        (None, 0),
        (0, None),
        (1, 2),
        (1, 2),
    ]
    requests = [(task, *pair) for pair in pairs for task in ("compare", "compose")] + [
        (None, 1, 2),
        ("Compare", 1, 2),
    ]
    return {
        "aut_lines": rng.sample(lines := number_lines(files), len(lines)),
        "aut_files": [
            (
                file_id,
                rng.choice([None, 1, 2, 3, 4]),
                f"{file_id}.aut",
                _random_timestamp(rng),
            )
            for file_id in ids[1:]
        ],
        "file_pairs": [(pair_id, *request) for pair_id, request in enumerate(requests)],
    }


def _make_system_tables(rng):
    copy_size = 18
    ids = rng.sample(
        [0, 2**63 - 1, *range(5, 20), *range(2**40, 2**40 + 2 * copy_size - 15)],
        2 * copy_size + 2,
    )
    base_edges = [
        (
            rng.randrange(copy_size - 3),
            rng.choice(["a", "a", "b", "tau"]),
            rng.randrange(copy_size),
        )
        for _ in range(2 * copy_size)
    ]
    base_edges += [
        (0, label, rng.randrange(copy_size))
        for label in (*EDGE_CASE_LABELS, "two\nlines", "cr\r")
    ]
    # Two cross-linked copies that differ in one edge, so some states are equivalent and others split in late rounds.
    edges = [
        (ids[s + offset], label, ids[d + rng.choice([0, copy_size])])
        for s, label, d in base_edges
        for offset in (0, copy_size)
    ][1:]
    invalid_edges = [
        (None, "a", ids[0]),
        (ids[-1], None, ids[0]),
        (ids[-1], "a", None),
        (1, "x", ids[0]),
        (ids[-1], "y", 1),
    ]
    phases = ["active", "active", "waiting", "waiting", "idle", None, "done"] * 3
    phases[copy_size - 1] = "failed"
    candidate_ids = [*ids, None, 1]

    changed_edges = (
        rng.sample(edges, 5)
        + [(rng.choice(ids), "b", rng.choice(ids)) for _ in range(3)]
        + invalid_edges
    )
    ops = ["add", "remove"] * 3 + ["ADD", None]
    changes = [
        (n, _random_timestamp(rng), rng.choice(ops), *rng.choice(changed_edges))
        for n in range(40)
    ]

    adjacency = plain.build_adjacency(edges)
    steps = []
    for run_id in range(60):
        state, started_at = ids[rng.choice([1, 2])], _random_timestamp(rng)
        for step_no in range(1, rng.randint(2, 7)):
            label, state = rng.choice(sorted(adjacency[state]) or [("stray", state)])
            logged_at = started_at + timedelta(minutes=25 * step_no - 25)
            row = (run_id, step_no, logged_at, label if rng.random() > 0.05 else None)
            steps += [row] * rng.choice([0, 2] + [1] * 12)
    rules = [
        (5, "a", "b"),
        (6, "a", None),
        (1, "b", "tau"),
        (2, "dead", None),
        (3, "dead", "x"),
        (4, None, "z"),
    ]
    return {
        "states": [
            (
                state,
                i in (1, 2),
                phases[i % copy_size],
                rng.choice([None, "", f"p{i % copy_size}"]),
            )
            for i, state in enumerate(ids)
        ],
        "transitions": rng.sample(
            rows := edges + edges[:9] + invalid_edges * 2 + [(None, None, None)],
            len(rows),
        ),
        "state_pairs": [
            (n, a, b)
            for n, (a, b) in enumerate(
                (a, b) for a in candidate_ids for b in candidate_ids
            )
        ],
        "transition_changes": changes + changes[:6],
        "run_steps": rng.sample(steps, len(steps)),
        "action_rules": rules,
        "protocol_states": [(state, False) for state in ids],
        "protocol_transitions": [
            (src, "tau" if label == "b" else label, dst) for src, label, dst in rows
        ]
        + [(ids[-1], "tau", ids[-1]), (ids[-2], "diverges", ids[-2]), (1, "tau", 1)],
    }


def _make_business_tables(rng):
    def maybe_null(value):
        return value if rng.random() > 0.08 else None

    return {
        "events": [
            (
                rng.randrange(70),
                maybe_null(_random_timestamp(rng)),
                maybe_null(rng.randrange(4)),
                maybe_null(rng.choice("xxX")),
            )
            for _ in range(90)
        ],
        "customer": [(key,) for key in (-1, 2**63 - 1, *range(12))],
        "orders": [
            (key, maybe_null(rng.randrange(14)), maybe_null(rng.choice("OOF")))
            for key in range(20)
        ],
        "lineitem": [
            (
                rng.randrange(22),
                maybe_null(rng.randrange(5)),
                maybe_null(rng.choice("NNR")),
            )
            for _ in range(30)
        ],
        "part": [(key,) for key in range(4)],
    }


def make_stable_block_edges(n_states=400, n_labels=10):
    """Return edges for states numbered from 1000 that form one block after the first round and never split."""
    return [
        (1000 + n, f"x{k}", 1000 + (7 * n + k) % n_states)
        for n in range(n_states)
        for k in range(n_labels)
    ]

"""Build a copy of a stored dataset with edge-case rows appended to its tables.

All values, including the malformed JSON and invalid timestamps, are synthetic test data.
"""

from __future__ import annotations

import json
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import count, pairwise, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from restitch.sources.schemas import COLUMN_DEFAULTS, FOREIGN_KEYS

INVALID_JSON_OBJECTS = [
    *(None, "", " ", "null", "7", '"text"', '[{"id": 1}]'),
    *(
        '{"id": 1',
        '{"id": 1} x',
        '{"id": 1}{"id": 2}',
        '{"id": 1}]',
        '{"id": 1}, 2',
        '﻿{"id": 1}',
    ),
    *(
        '{"id": NaN}',
        '{"id": 01}',
        '{"id": 1.}',
        '{"id": -}',
        '{"id": +1}',
        '{"id": 1 2}',
        '{"id": \x011\x01}',
    ),
    '{"id": 1},{"\\u0000end":0}] junk',
    *("{'id': 1}", "{1: 2}", '{"id": 1,}', '{"id": "a\tb"}', '{"id": "\\x"}'),
]

JSON_PAIRS = [
    # Equal values with different serializations.
    ("100", "1e2"),
    ("0.5", "5E-1"),
    ("-0.0", "0"),
    ("1.50", "1.5"),
    ("1" + "0" * 45, "1e45"),
    ("1e400", "10e399"),
    ('"\\u00e9\\/"', '"é/"'),
    ("[1,\n2]", "[1, 2.0]"),
    ('{"a": 1, "b": {"c": 2, "d": [3]}}', '{"b":{"d":[3.0],"c":2},"a":1}'),
    ('{"a": 1, "a": 2}', '{"a": 2}'),
    # Similar but unequal values.
    ("1", '"1"'),
    ("1", "true"),
    ("10", "1"),
    ("-1", "1"),
    ("0.01", "0.1"),
    ("1" + "0" * 45, "1" + "0" * 44 + "1"),
    ("[0.1000000000000000055511151231257827021181583404541]", "[0.1]"),
    ("1" * 1_001, "1" * 1_000 + "2"),
    ('"\\u0000number:7"', "7"),
    ("[1, 2]", "[2, 1]"),
    ("null", '"null"'),
    ('{"a": null}', "{}"),
    ('"a \\" 1.0"', '"a \\" 1"'),
    ('"é"', '"é"'),
]

DATES = [
    *(
        "2025-08-22",
        "1969-12-31",
        "0001-01-01",
        "9999-12-31",
        "1582-10-10",
        "0000-01-01",
        "2025-02-29",
    ),
    *(
        "2025-8-22",
        "2025",
        "2025-08-22\n",
        " 2025-08-22",
        "2025-08-22 BC",
        "infinity",
        "202٥-08-22",
        "",
    ),
]
TIMES = [
    *(
        "00:00:00",
        "23:59:59.9999999",
        "12:34:56.5",
        "12:34:56.0000001",
        "24:00:00",
        "12:60:00",
        "12:34",
        "12:34:56.",
    ),
    *(
        "12:34:56.5-08",
        "12:34:56-00:00",
        "12:34:56+05:41:16",
        "12:34:56+23:59",
        "12:34:56+24",
        "12:34:56+0530",
    ),
    *(
        "12:34:56\n",
        " 12:34:56Z\t",
        "12:34:56-00:00:30",
        "12:34:56-00:00:00",
        "12:34:56z",
        " 12:34:56",
    ),
]
TIMESTAMPS = [
    *(
        "2025-03-09 02:30:00",
        "2025-11-02T01:30:00",
        "1883-11-18 12:01:00",
        "1969-12-31 23:59:59.9995",
    ),
    *(
        "0001-01-01 00:00:00+01:00",
        "9999-12-31 23:59:59.999999",
        "9999-12-31 23:59:59-01:00",
    ),
    *(
        "2025-08-22t14:00:00",
        "2025-08-22  14:00:00",
        "2025-02-30 00:00:00",
        "2025-08-22 14:00:00+99:99",
    ),
    *("2025-08-22 14:00:00.120", "\t2025-08-22 14:00:00.1234567890123456789012Z "),
    *(f"2025-08-22 {text}" for text in TIMES),
    *DATES,
]
WALL_TIMES = [
    *(
        datetime(2025, 3, 9, 2),
        datetime(2025, 3, 9, 3),
        datetime(2025, 11, 2, 1),
        datetime(2025, 11, 2, 2),
    ),
    *(datetime(1883, 11, 18, 12, 1), datetime(1969, 12, 31, 23, 59, 59, 999500)),
    *(
        datetime(1, 1, 3),
        datetime(1582, 10, 10),
        datetime(9999, 12, 29, 23, 59, 59, 999999),
    ),
]
TEXTS = [
    None,
    "",
    " ",
    "NULL",
    '"',
    '""',
    "\\",
    "\\N",
    "a,b",
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\n",
    "#a",
    " 😀",
    "[x]",
    "}",
]


def write_with_edge_cases(source_dir: Path, target_dir: Path) -> None:
    """Copy the query input tables from ``source_dir`` to ``target_dir``, appending the edge-case rows."""
    extra_rows = {
        "nation": [],
        "region": [],
        **_build_accounts(),
        **_build_stored_tables(),
        **_build_tenant(),
        "feed_messages": _build_messages(),
    }
    extra_rows |= {
        "cat_column_defaults": _build_column_defaults(),
        "cat_foreign_keys": _build_foreign_keys(),
    }
    for name, rows in extra_rows.items():
        source_table = pq.read_table(source_dir / f"{name}.parquet")
        edge_case_table = pa.Table.from_pylist(rows, source_table.schema)
        pq.write_table(
            pa.concat_tables([source_table, edge_case_table]),
            target_dir / f"{name}.parquet",
        )


def _build_accounts() -> dict[str, list[dict]]:
    updates = [
        *(("attrs", *pair) for pair in JSON_PAIRS),
        *(("attrs", '{"id": 1}', text) for text in INVALID_JSON_OBJECTS),
        ("attrs", None, "null"),
        ("risk_score", 0.0, -0.0),
        ("risk_score", float("nan"), float("nan")),
        ("tag_list", [None, "a"], ["a", None]),
        ("tag_list", [], [None]),
        ("flags", [("a", "1"), ("b", None)], [("b", None), ("a", "1")]),
        ("flags", [("a", None)], []),
        ("postal", None, {"town": None, "zip": None}),
        ("postal", {"town": "a", "zip": None}, {"town": None, "zip": "a"}),
        ("badge", None, b""),
        *(("display_name", text, "renamed") for text in TEXTS),
        ("tag_list", None, TEXTS),
        ("flags", None, [(key, value) for key, value in zip(TEXTS[1:], TEXTS)]),
        *(
            ("postal", None, {"town": town, "zip": zip_code})
            for town, zip_code in pairwise(TEXTS)
        ),
    ]
    old_rows = [
        {"account_id": -index, column: value}
        for index, (column, value, _) in enumerate(updates, 1)
    ]
    new_rows = [
        {"account_id": -index, column: value}
        for index, (column, _, value) in enumerate(updates, 1)
    ]
    new_rows.append(
        {
            "account_id": -(10**9),
            "attrs": "7" * 1_001,
            "created_at": WALL_TIMES[0],
            "badge": b"7",
        }
    )

    intervals = product(
        [0, 1, -13, None], [0, -1, 1], [0, -1, 90_000_500_000, -(2**63)]
    )
    inserts = [
        *(
            {"cutoff_time": text, "sweep_time": text, "call_time": text}
            for text in TIMES + TEXTS
        ),
        *(
            {"created_at": ts, "updated_at": ts, "last_login": ts.replace(tzinfo=UTC)}
            for ts in WALL_TIMES
        ),
        *({"grace_period": interval} for interval in intervals),
    ]
    new_rows += [
        {"account_id": account_id} | values
        for account_id, values in enumerate(inserts, 1000)
    ]
    # A 70-level chain, a three-node cycle with an attached child, and a self-reference.
    parents = {account_id: account_id - 1 for account_id in range(2000, 2070)} | {
        1: 2,
        2: 3,
        3: 1,
        4: 3,
        5: 5,
    }
    new_rows += [
        {"account_id": child, "parent_id": parent} for child, parent in parents.items()
    ]
    old_rows.append({"account_id": 6, "parent_id": 5})
    return {"accounts_old": old_rows, "accounts_new": new_rows}


def _build_stored_tables() -> dict[str, list[dict]]:
    # Every combination of absent, all-null and populated rows across the four snapshots.
    histories = product(
        [None, {}, {"amount": Decimal("1.00"), "value_date": date(1, 1, 1)}], repeat=4
    )
    ledger = [
        {"account_id": -1, "line_no": line_no, "snap": snap} | values
        for line_no, history in enumerate(histories)
        for snap, values in enumerate(history, 1)
        if values is not None
    ]
    for line_no, memos in enumerate(product(TEXTS, repeat=2)):
        key = {"account_id": -2, "line_no": line_no}
        ledger += [
            key | {"memo": memo, "snap": snap} for snap, memo in enumerate(memos, 1)
        ]
    for line_no, ts in enumerate(WALL_TIMES):
        rekeyed_row = {"account_id": 2**63 - 1, "booked_at": ts}
        ledger += [
            rekeyed_row | {"line_no": line_no + snap, "snap": snap} for snap in (1, 2)
        ]

    duplicate_key_rows = [
        (1, 1, None),
        (1, 1, None),
        (1, 2, 2),
        (1, None, 2),
        (2, 1, None),
        (2, 1, 3),
        (2, 2, 3),
        (2, 2, 3),
    ]
    devices = [
        {"serial_no": "crowded", "snap": snap, "opt_001": a, "opt_118": b}
        for snap, a, b in duplicate_key_rows
    ]
    devices += 2 * [
        {"serial_no": "gone", "snap": 1},
        {"serial_no": "", "snap": 2},
        {"snap": 1},
        {"snap": 2},
    ]
    devices += [
        {"serial_no": "twice", "opt_002": snap, "snap": snap}
        for snap in (1, 1, 2, 2, 2)
    ]
    grants = [
        {"account_id": -1, "role_code": text, "snap": 1 + n % 2}
        for n, text in enumerate(TEXTS[1:])
    ]
    return {
        "ledger_lines": ledger,
        "devices": devices,
        "role_grants": grants + grants[:4] + [grants[0] | {"snap": 2}],
        "access_log": [
            {"http_status": 1, "snap": 1},
            {"elapsed_ms": 1, "snap": 2},
            {"endpoint": "later", "snap": 3},
        ],
    }


def _build_tenant() -> dict[str, list[dict]]:
    """Build an extra tenant's catalog rows and row images from (columns, primary key, images by snapshot) specs."""
    time_columns = [(name, name, None) for name in ("date", "timetz", "timestamptz")]
    time_columns += [
        (f"{name} {precision}", name.upper(), precision)
        for name in ("time", "timestamp")
        for precision in (-1, 3, 6, 9)
    ]
    time_images = [
        json.dumps({name: text for name, _, _ in time_columns})
        for text in [*TIMES, *TIMESTAMPS, 5, None, ["x"]]
    ]
    base_columns = [("id", "int8", None), ('a "b".c', "numeric", None)]
    old_images, new_images = (
        [
            f'{{"id": {id_}, "a \\"b\\".c": {pair[side]}, "dropped": {side}}}'
            for id_, pair in enumerate(JSON_PAIRS)
        ]
        for side in (0, 1)
    )
    duplicate_key_images = [
        json.dumps({"id": key, 'a "b".c': value})
        for key, value in product([1, None], [1, 2, 3])
    ]
    common_fields_image = '{"id": 9223372036854775808, "site": 2147483648, "seq": 1.0, "code": 5, "paid": "true", "ID": 1}'
    # A chain, a cycle with an attached child, self-references, and missing or duplicate parents.
    hierarchy = [
        (1, None),
        (2, 1.0),
        (3, 2),
        (4, 5),
        (5, 4),
        (6, 5),
        (7, 7),
        (8, 8),
        (8, 3),
        (9, "1"),
        (10, 99),
    ]
    hierarchy_columns = [("id", "int8", None), ("parent", "int8", None)]
    old_hierarchy, new_hierarchy = (
        [json.dumps({"id": id_, "parent": parent}) for id_, parent in edges]
        for edges in (
            [(-1, None), (-2, -1), (-3, -2), (-4, -1), (-5, -1)],
            [*hierarchy, (-4, 3), (-5, -1)],
        )
    )
    evolved_columns = [*base_columns, ("due", "date", None), ("note", "text", None)]
    evolved_images = [
        json.dumps({"id": id_, 'a "b".c': value, "due": "1970-01-03", "note": None})
        for id_, value in ((1, 1.5), (2, 2), (4, 1.5))
    ]
    table_specs = {
        "family": (hierarchy_columns, [1], {1: old_hierarchy, 2: new_hierarchy}),
        "wider": (
            evolved_columns,
            [1],
            {1: [' {"id": 1}', '{"id": 2}', '{"id": 3}'], 2: evolved_images},
        ),
        "wider from nothing": (evolved_columns, [], {1: ["{ }"], 2: evolved_images}),
        "wider by the clock": (
            evolved_columns,
            [1],
            {1: ['{"id": 1}'], 2: evolved_images},
        ),
        "times": (time_columns, [], {1: time_images[::2], 2: time_images}),
        "keyed": (
            base_columns,
            [1],
            {1: old_images, 2: new_images, 3: ["broken later"]},
        ),
        "Keyed": (base_columns, [2], {1: old_images, 2: new_images}),
        "keyless": (base_columns, [], {1: old_images * 2, 2: new_images * 3}),
        "repeats": (
            base_columns,
            [9, 1],
            {1: duplicate_key_images[:5] * 2, 2: duplicate_key_images[1:] * 2},
        ),
        "broken": (
            base_columns,
            [1],
            {
                1: duplicate_key_images,
                2: [
                    *INVALID_JSON_OBJECTS,
                    "{}",
                    common_fields_image,
                    '{"id": 1, "id": -0}',
                ],
            },
        ),
        "same name": (
            [("on", "date", None), ("on", "text", None)],
            [9],
            {2: ['{"on": "1970-01-02"}']},
        ),
        "no columns": ([], [], {1: ["{}"], 2: ["{}", '{"a": 1}']}),
    }
    extra_rows = {
        name: []
        for name in (
            "cat_tables",
            "cat_publications",
            "cat_columns",
            "cat_indexes",
            "row_images",
        )
    }
    # Space the IDs widely so that duplicates of a row fall into different blocks.
    ids = count(-1, -100_003)
    for table_name, (columns, key, snapshots) in table_specs.items():
        table = {"schema_name": "odd.tenant", "table_name": table_name}
        extra_rows["cat_tables"] += [table] * 2
        extra_rows["cat_publications"] += [table | {"pubname": "pub_tenants"}] * 2
        for attnum, (name, type_name, precision) in enumerate(columns, 1):
            column = {
                "attnum": attnum,
                "column_name": name,
                "type_name": type_name,
                "time_precision": precision,
            }
            extra_rows["cat_columns"].append(
                table | column | {"not_null": False, "is_dropped": False}
            )
        flags = dict.fromkeys(
            ["is_partial", "has_expressions", "is_replica_identity"], False
        )
        flags |= dict.fromkeys(["is_primary", "is_unique", "is_valid"], True)
        extra_rows["cat_indexes"].append(
            table | flags | {"index_id": next(ids), "attnums": key}
        )
        for snap, images in snapshots.items():
            extra_rows["row_images"] += [
                table | {"image_id": next(ids), "snap": snap, "image": text}
                for text in images
            ]
    return extra_rows


def _build_column_defaults() -> list[dict]:
    defaults = [
        ("wider", 2, " 1.50 "),
        ("wider", 3, '"1970-01-03"'),
        ("wider by the clock", 3, None),
    ]
    return [
        dict(zip(COLUMN_DEFAULTS.names, ("odd.tenant", *default), strict=True))
        for default in defaults * 2
    ]


def _build_foreign_keys() -> list[dict]:
    keys = [([2], "family", [1])] * 2 + [
        ([2], "wider", [1]),
        ([2, 1], "family", [1]),
        ([], "family", []),
    ]
    keys += [([9], "family", [1]), ([2], "gone", [1]), ([1, 2], "repeats", [2, 1])]
    tenant = "odd.tenant"
    rows = (
        (-index, tenant, "family", attnums, tenant, *referenced)
        for index, (attnums, *referenced) in enumerate(keys, 1)
    )
    return [dict(zip(FOREIGN_KEYS.names, row, strict=True)) for row in rows]


def _build_messages() -> list[dict]:
    line_numbers = count()

    def build_event(
        op='"c"', ts_ms="1756000000000", before="null", fields="", key=None
    ):
        key = key or f'"account_id": -1, "line_no": {next(line_numbers)}'
        return f'{{"payload": {{"op": {op}, "ts_ms": {ts_ms}, "before": {before}, "after": {{{key}{fields}}}}}}}'

    amounts = [
        "1.5",
        '"1.500"',
        '"1.505"',
        '"-0"',
        '"007"',
        '"1e2"',
        '" 1"',
        '"999999999999.99"',
        '"1000000000000"',
    ]
    epoch_offsets = [
        "-62135596800000000",
        "-62135596800000001",
        "253402300799999999",
        "253402300800000000",
        "-719162",
    ]
    epoch_offsets += ["-719163", "2932896", "2932897", "1.0", '"1"', "{}"]
    shared_key = '"account_id": -3, "line_no": 1'
    bodies = [
        *INVALID_JSON_OBJECTS,
        *(build_event() + suffix for suffix in (" \n", "]", ",1", "}")),
        '{"payload": []}',
        '{"Payload": {}}',
        *(build_event(op=op) for op in ('"C"', '["c"]', '"d"', '"x", "op": "u"')),
        *(
            build_event(ts_ms=ts)
            for ts in ("1756000000000.0", "1e3", "9223372036854775808", "-1", "7199999")
        ),
        *(
            build_event(key=key)
            for key in ('"account_id": -1', '"account_id": "1", "line_no": 1')
        ),
        *(
            build_event(fields=f', "amount": {amount}, "memo": {amount}')
            for amount in amounts
        ),
        *(
            build_event(fields=f', "booked_at": {offset}, "value_date": {offset}')
            for offset in epoch_offsets
        ),
        *(
            build_event(ts_ms=ts, key='"account_id": -2, "line_no": 1')
            for ts in ("1755871200000", "1755579600000")
        ),
    ]
    for after, before in JSON_PAIRS:
        ts_ms = str(1756000000000 + 20_000 * len(bodies))
        bodies.append(
            build_event('"u"', ts_ms, fields=f', "memo": {after}', key=shared_key)
        )
        bodies.append(
            build_event(
                '"u"',
                ts_ms,
                before=f'{{"memo": {before}, {shared_key}}}',
                key=shared_key,
            )
        )

    start = datetime(2025, 8, 24, tzinfo=UTC)
    ledger_metadata = {
        "topic": "public.ledger_lines",
        "partition_no": 99,
        "enqueued_at": start,
        "message_key": "",
    }
    rows = [ledger_metadata | {"body": body} for body in bodies + bodies[-3:]]
    # Gaps of exactly and just over two hours, with message sizes around the batch limit.
    for step, size in enumerate([0, 16_384, 0, 1, 16_383, 16_385, 1]):
        enqueued_at = start + timedelta(hours=2 * step, microseconds=step // 2)
        rows.append(
            {
                "topic": "odd",
                "partition_no": 0,
                "enqueued_at": enqueued_at,
                "body": "x" * size,
            }
        )
    sequenced_rows = [
        row | {"seq_no": seq_no}
        for row, seq_no in zip(rows, count(-50_000_000, 1_000_003), strict=False)
    ]
    return sequenced_rows + sequenced_rows[-9:]

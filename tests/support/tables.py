"""Helpers for writing test input tables, plus an edge-case dataset. All rows are synthetic."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfrank.operators.catalog import MAX_POOLED_ROWS
from shelfrank.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def to_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Convert rows to an Arrow table using the declared schema of the named input table."""
    columns = [column.split() for column in SCHEMAS[name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def append_rows(data_dir: Path, name: str, rows: list[tuple]) -> None:
    """Append rows to a table as a new Parquet part file."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
    )


def write_tables(data_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write every input table to ``data_dir``; omitted tables are written empty."""
    for name in SCHEMAS:
        append_rows(data_dir, name, rows_by_table.get(name, []))
    return str(data_dir)


def read_rows(data_dir: Path) -> dict[str, list[tuple]]:
    """Read the rows of every input table in ``data_dir``, keyed by table name."""
    tables = {name: pq.read_table(data_dir / f"{name}.parquet") for name in SCHEMAS}
    return {
        name: [tuple(row.values()) for row in table.to_pylist()]
        for name, table in tables.items()
    }


_GRADES = ("1", "2.5", " 3 ", "2.49", None, "2,33", "3.00", "NaN", "0.5", "7")
_SEARCHES = ("steel hinge", "hinge", "Steel  HINGE", "brass hinge two pack")
_LONG_TEXT = " ".join(f"term{n % 700} 12 inches" for n in range(4_000))
_MARCH_3 = datetime(2025, 3, 3, 23, 59, 59)
_MARCH_9 = datetime(2025, 3, 9)

EDGE_CASE_ROWS = {
    "judgments": [
        (-7, None, None, None, "2"),
        (-6, None, "", "the of and", "3"),
        (-5, None, "?!", "zzz", "1"),
        (-4, None, "yyy yyy", None, "2.5"),
        (-3, 999, "Café_latte 2", "inches İK é one", "2.5\n"),
        (-2, 1, "Made to measure", "option 7", "2.67"),
        (-1, 1, "Made to measure", "option 8 cm", "1.33"),
        (2**62, 4, None, _LONG_TEXT, "\t2"),
        (2**62 + 1, 5, "Blank", "blank", "2"),
        (2**62 + 2, 4, "Long", "term3", "3"),
        # Duplicate groups with interleaved IDs, both within one product and across two products with identical text.
        *(
            (
                900_000 + n,
                2 + n % 7 // 6,
                "Door hinge",
                _SEARCHES[n % 4],
                _GRADES[n % 10],
            )
            for n in range(45)
        ),
    ],
    "product_attributes": [
        (None, None, None),
        (None, "Maker", "Nobody"),
        (5, None, None),
        (4, "Width 3", None),
        (4, None, "x 4 ft"),
        (4, "inches", "5"),
        (4, "inches", "5"),
        *(
            (1, f"Option {n % 40}", f"{n % 90} cm by {n % 7} in")
            for n in range(MAX_POOLED_ROWS + 50)
        ),
    ],
    "product_descriptions": [
        (None, "Belongs to nobody"),
        (1, "Cut to any size."),
        (4, _LONG_TEXT),
        (4, "A second text, 90° <b>bold</b>\r\n木材"),
        (5, None),
        (6, "--"),
        *(
            (uid, "A sturdy steel hinge for doors and gates, 3 in. x 4 in.")
            for uid in (2, 3, *range(10, 19))
        ),
    ],
    "stopword_lines": [
        ("can't,",),
        ("THE",),
        ("",),
        ("...",),
        ("of, and",),
        ("naïve_one",),
        ("Kelvin",),
    ],
    "judgment_feed": [
        (800_001, -7, 2, "Door hinge", "hinge", "3", _MARCH_9),
        (800_002, -7, 3, "Door hinge", "steel hinge", "1", _MARCH_3),
        (800_001, -7, 2, "Door hinge", "hinge", "3", _MARCH_9),
        (800_003, -2, None, None, None, None, None),
        (800_005, 77_000_000, 1, "Made to measure", "option 7", "2", _MARCH_3),
        (800_004, 77_000_000, 999, "Unknown", "unseen words", "n/a", _MARCH_3),
        (800_006, -5, None, "?!", "zzz", "2", datetime(2024, 12, 31)),
    ],
    "csv_lines": [
        (700_000 + offset, "odd.csv", kind, offset + 1, line)
        for offset, (kind, line) in enumerate(
            [
                ("judgments", "1,2,looks,valid,3"),
                ("judgments", r'7,"8","a \"b\", \\ \c",say "hi"\, 2.50 '),
                ("judgments", '7,"",,"",'),
                ("judgments", '7,8,"a"b,c,3'),
                ("judgments", r'7,8,a,b,"3\"'),
                ("judgments", "7,x,a,b,3"),
                ("judgments", ",8,a,b,3"),
                ("judgments", "1234567890123456789,8,a,b,3"),
                ("judgments", "7,8\n,a,b,3"),
                ("Judgments", "7,8,a,b,3"),
                ("attributes", '007, "a,b"'),
                ("attributes", "7;a;b"),
                ("attributes", " "),
                ("attributes", ""),
                ("descriptions", '7,"a""b"'),
                ("descriptions", '7,"' + r"long \" text, " * 5_000 + '"'),
            ]
        )
    ],
    "vector_lines": [
        (700_000 + offset, line)
        for offset, line in enumerate(
            [
                "  2.5  ",
                "  # 1 2:3",
                "   ",
                "3 1:0 000000000000007:1.5E-4 20000:2e2",
                "3 0:1",
                "3 20001:1",
                "3 99999999999999999999:1",
                "3 2:1 2:1",
                "3 5:1 2:1",
                "3 2:1e999",
                "1e999 2:1",
                "-1 2:1",
                "3\t2:1",
                "3 2:.5",
                "3 2:1\n",
                "2 " + " ".join(f"{index}:1" for index in range(1, 6_000)),
            ]
        )
    ],
}

"""Inject data quality issues into a copy of the smallest generated tables. All edge-case values are synthetic."""

from __future__ import annotations

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Columns to skew in each table: one hot key is assigned to about a third of the rows.
SKEWED_COLUMNS = {
    "push_feature": ["doc_id"],
    "push_click": ["hdid", "doc_id"],
    "device_day": ["hdid"],
    "device_list": ["hdid"],
    "device_profile": ["hdid", "mate_id"],
    "risk_feature": ["uid"],
    "pay_order": ["userid"],
    "identity_link": ["link_value"],
    "nick_history": ["newnick"],
    "text_punish": ["uid"],
    "lookup_entry": [],
}
NON_NULLABLE_COLUMNS = {"dt", "order_id", "link_type", "dict_name"}
EDGE_CASE_STRINGS = [
    "",
    " ",
    "0",
    "007",
    "a,b|c",
    "x:y=z",
    'say "hi"',
    "Ｚ",
    "😀😀",
    "2021-02-30",
]
EDGE_CASE_LINES = [
    "",
    "7,7",
    "7,7,0",
    " 0008 , 7 ",
    "1,2,",
    f"{'9' * 18},0,{'9' * 9}",
    *(f"{n},0" for n in range(150)),
]


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    """Copy the tables, injecting nulls, edge-case values, hot keys, duplicate rows and an invalid snapshot date."""
    rng = random.Random(0)
    for name, skewed_columns in SKEWED_COLUMNS.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = table.to_pylist()
        hot_keys = {
            column: next(row[column] for row in rows if row[column])
            for column in skewed_columns
        }
        for row_index, row in enumerate(rows):
            row.update(
                {
                    column: value
                    for column, value in hot_keys.items()
                    if rng.random() < 1 / 3
                }
            )
            _inject_edge_case_value(row, rng.choice(table.schema), rng)
            if "order_id" in row:
                row["order_id"] = row_index
            if "dt" in row and row_index % 100 == 99:
                row["dt"] = "2021-05-32"
        rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    lines = (
        pq.read_table(source_dir / "edge_line.parquet")["line_text"].to_pylist()
        + EDGE_CASE_LINES
    )
    pq.write_table(
        pa.table({"line_no": range(len(lines)), "line_text": lines}),
        target_dir / "edge_line.parquet",
    )


def _inject_edge_case_value(row: dict, field: pa.Field, rng: random.Random) -> None:
    if field.name in NON_NULLABLE_COLUMNS or rng.random() < 0.75:
        return
    if pa.types.is_string(field.type):
        row[field.name] = rng.choice([None, *EDGE_CASE_STRINGS])
    elif pa.types.is_floating(field.type):
        row[field.name] = rng.choice([None, math.nan, math.inf, -0.0, -1.0])
    else:
        row[field.name] = (
            rng.choice([None, 0, 2, -1]) if pa.types.is_integer(field.type) else None
        )

"""Dirty copies of the sample tables, covering the edge cases that their schemas allow.

All corrupted data here, including the malformed files and names, is synthetic test data.
"""

import math
import random
from collections.abc import Sequence
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from tallyward.sources.tables import GRADE_COLUMNS, SCHEMAS

Rows = list[dict[str, Any]]

EDGE_CASE_NAMES = (
    "",
    " padded ",
    'a "quoted", name',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash",
    "#1",
    "é𝄞",
    "\uffff",
)
EDGE_CASE_BODIES = (
    "\ufeff\r\n\nCDS_CODE;ETHNIC;ENR_TOTAL;ETHNIC\n 007 ;5; 1,234 ;9\n\n"
    "008;x;1234567890;1\n009;1\n;;;\n;;;;",
    'CDS_CODE,SCHOOL,ETHNIC,ENR_TOTAL\n1,"a, ""b""",5,"1,000"\n'
    '2,"open,5,7\n3,in"side,5,7\n4,"NA",NA,""\n',
    'a|b,c\n1|2\n"x|y",3\n',
    "rate,Rate,2 é,,rate\n1,01,-0.5,,x\n-7,2,3,*,y\n12345678901234567890123,3,4,NA,z\r",
    "\n\r\n",
    "only a header",
    " \n \n",
)


def write_dirty_tables(source_dir: str, output_dir: Path) -> str:
    rng = random.Random(7)
    for name in SCHEMAS:
        sample = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = sample.to_pylist()
        _CORRUPTORS.get(name, lambda *_: None)(rows, rng)
        rng.shuffle(rows)
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(2):
            part_table = pa.Table.from_pylist(rows[part::2], sample.schema)
            pq.write_table(
                part_table, output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(output_dir)


def write_empty_tables(source_dir: str, output_dir: Path) -> str:
    for name in SCHEMAS:
        pq.write_table(
            pq.read_schema(f"{source_dir}/{name}.parquet").empty_table(),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _inject_values(
    rows: Rows, dice: random.Random, columns: str, values: Sequence[Any], num_rows: int
) -> None:
    """Set each column to each value in ``num_rows`` randomly sampled rows."""
    for column in columns.split():
        for value in values:
            for row in dice.sample(rows, num_rows):
                row[column] = value


def _corrupt_persons(rows: Rows, dice: random.Random) -> None:
    rows_2019 = [row for row in rows if row["survey_year"] == 2019]
    head_columns = (
        "poverty_head momloc_head poploc_head sploc_head nchild_head gcrespon_head"
    )
    _inject_values(
        rows_2019,
        dice,
        f"{head_columns} age_mom age_pop related_mom related_pop",
        [None],
        100,
    )
    _inject_values(rows, dice, "perwt hhwt", [0, -3], 60)
    _inject_values(rows_2019, dice, "puma statefip", [1234567, -4], 20)
    _inject_values(rows_2019, dice, "survey_year", [2020], 30)
    _inject_values(rows_2019, dice, "survey_year", [1999], 1)
    _inject_values(rows, dice, "race", [0, 77], 20)
    _inject_values(rows, dice, "rentgrs", [0], 100)
    for row in dice.sample(
        [row for row in rows if row["pernum"] == 1 and row["ownershp"] == 1], 40
    ):
        row["pernum"] = 99


def _corrupt_county_population(rows: Rows, dice: random.Random) -> None:
    _inject_values(
        rows,
        dice,
        "white asian",
        [" 12,345 ", "1.5", "-2", "9" * 16, "", "12\n", None],
        1,
    )
    short_label = rows[5]["area_label"].removesuffix(" County, Marovia")
    rows.append({**rows[6], "area_label": short_label})


def _corrupt_report_pages(rows: Rows, dice: random.Random) -> None:
    _inject_values(rows, dice, "html http_status", [None], 10)
    _inject_values(rows, dice, "http_status", [206], 5)
    _inject_values(rows, dice, "agg_level", ["region", "state"], 3)
    _inject_values(rows, dice, "school_year", ["", "n/a é", "2020"], 3)
    _inject_values(rows, dice, "cds", ["", "23", "2300101"], 5)
    max_id = max(row["page_id"] for row in rows)
    for offset, row in enumerate(dice.sample(rows, 30), start=1):
        rows.append(
            {**row, "page_id": max_id + offset, "html": dice.choice(rows)["html"]}
        )


def _corrupt_enrollment(rows: Rows, dice: random.Random) -> None:
    recent_rows = [row for row in rows if row["file_year"] >= 2020]
    _inject_values(
        recent_rows,
        dice,
        " ".join([*GRADE_COLUMNS[::3], "enr_total"]),
        [None, -40, 0],
        8,
    )
    _inject_values(rows, dice, "ethnic", [None, 8, 12, -1], 20)
    _inject_values(rows, dice, "county school gender", [None, *EDGE_CASE_NAMES], 3)
    _inject_values(
        rows, dice, "cds_code", ["", "7", "2300101", "23001010058166\n", "é" * 14], 4
    )
    _inject_values(rows, dice, "file_year", [2010], 1)
    _inject_values(rows, dice, "file_year", [2015], 40)
    rows += [dict(row) for row in dice.sample(rows, 200)]
    rows += [{**row, "enr_total": 9} for row in dice.sample(rows, 100)]


def _corrupt_absenteeism(rows: Rows, dice: random.Random) -> None:
    _inject_values(rows, dice, "eligible_count absent_count", [None, 0, -5], 60)
    _inject_values(
        rows, dice, "county_code district_code school_code", [None, -3, 123456789], 10
    )
    _inject_values(
        rows,
        dice,
        "county_name school_name reporting_category",
        [None, *EDGE_CASE_NAMES],
        5,
    )
    _inject_values(rows, dice, "academic_year", ["", "0999-00", "20/21 é", "2019"], 25)
    for key_parts in ((1, 1101, 5), (11, 101, 5)):
        codes = dict(
            zip(("county_code", "district_code", "school_code"), key_parts, strict=True)
        )
        rows.append({**rows[0], "aggregate_level": "S", **codes})
    rows += [dict(row) for row in dice.sample(rows, 200)]
    rows += [{**row, "absent_count": 9} for row in dice.sample(rows, 100)]


def _corrupt_raw_files(rows: Rows, dice: random.Random) -> None:
    _inject_values(rows, dice, "body", [None, ""], 2)
    for dataset in ("enrollment", "career"):
        sampled_rows = dice.sample(
            [row for row in rows if row["dataset"] == dataset], len(EDGE_CASE_BODIES)
        )
        for row, body in zip(sampled_rows, EDGE_CASE_BODIES, strict=True):
            row["body"] = body


def _corrupt_districts(rows: Rows, dice: random.Random) -> None:
    _inject_values(rows, dice, "geom", [None, [], [[]]], 1)
    _inject_values(rows, dice, "srid", [9999], 1)
    _inject_values(rows, dice, "cd_code", [rows[3]["cd_code"]], 5)
    max_id = max(row["object_id"] for row in rows)
    rows += [
        {**row, "object_id": max_id + offset}
        for offset, row in enumerate(dice.sample(rows, 4), start=1)
    ]


def _corrupt_broadband_coverage(rows: Rows, dice: random.Random) -> None:
    _inject_values(rows, dice, "geom", [None, [], [[[]]]], 5)
    _inject_values(rows, dice, "srid", [None, 9999], 5)
    _inject_values(rows, dice, "max_ad_dn max_ad_up", [None, math.nan, 0.0], 2)
    _inject_values(rows, dice, "provider technology block_code", [None, ""], 30)


_CORRUPTORS = {
    "persons": _corrupt_persons,
    "county_population": _corrupt_county_population,
    "report_pages": _corrupt_report_pages,
    "enrollment": _corrupt_enrollment,
    "absenteeism": _corrupt_absenteeism,
    "raw_files": _corrupt_raw_files,
    "districts": _corrupt_districts,
    "broadband_coverage": _corrupt_broadband_coverage,
}

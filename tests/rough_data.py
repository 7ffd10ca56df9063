"""Generate a dirty copy of the sample extracts. All injected defects and edge-case strings are synthetic test data."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from riskloom.sources.schemas import EXTRACT_SCHEMAS, is_attribute
from tests.support import INF, NAN

EDGE_CASE_DOUBLES = [None, NAN, INF, -INF, 0.0, -0.0, -1.0]
EDGE_CASE_INTEGERS = [None, 0, -1, 3]
EDGE_CASE_STRINGS = [
    *[
        None,
        "",
        " ",
        "nan",
        "NaN",
        "XNA",
        "xna",
        "Missing",
        "Café",
        "CAFÉ",
        "Café",
        "\U0001f600",
        "￮",
    ],
    *[
        "a.b",
        "a`b",
        "a,b",
        "ab",
        'say "x"',
        "back\\slash",
        "two\nlines",
        "no#2",
        "${env:HOME}",
        "{x}",
    ],
]
EDGE_CASE_CSV_LINES = {
    "shuffled.csv": [
        "organization_type,Sk_Id_Curr,,AMT_CREDIT,extra,CNT_CHILDREN",
        '" padded ",1,0,.5,x,+2',
        '"",2,1,5.,x,-0',
        '"NA",3,2,"1e3",,007',
        'a"b,4,3,1,x,1',
        '"a"b,5,4,1,x,1',
        '"open,6,5,1,x,1',
        "a,7,6,1e999,x,1",
        "a,8,7,Infinity,x,1",
        "a,9,8, 1,x,1",
        "a,10,9,1d,x,1",
        "a,11,10,1,x,2147483648",
        "a,9223372036854775808,11,1,x,1",
        "a,١٢,12,1,x,1",
        '"""",13,13,1,x,1',
        "",
    ],
    "header_only.csv": ["SK_ID_CURR,TARGET"],
    "without_id.csv": ["TARGET", "1", "0"],
    "broken_header.csv": ['SK_ID_CURR,"TARGET', "1,0"],
}


def write_dirty_copy(source_dir, target_dir):
    """Copy the extracts, injecting edge-case values into all attributes and skewing the join keys.

    About a third of each history table's rows are assigned to a single applicant, loan or bureau credit.
    """
    rng = np.random.default_rng(7)
    hot_applicant_id = pq.read_table(Path(source_dir) / "application_train.parquet")[
        "sk_id_curr"
    ][0].as_py()
    for name in EXTRACT_SCHEMAS:
        source_table = pq.read_table(Path(source_dir) / f"{name}.parquet")
        columns = source_table.to_pydict()
        if name == "application_csv":
            _append_edge_case_lines(columns)
        else:
            _inject_edge_case_values(columns, source_table.schema, rng)
            _inject_key_skew(name, columns, hot_applicant_id, rng)
        dirty_table = pa.Table.from_pydict(
            columns,
            pa.schema([(field.name, field.type) for field in source_table.schema]),
        )
        pq.write_table(
            dirty_table.take(rng.permutation(len(dirty_table))),
            Path(target_dir) / f"{name}.parquet",
        )


def _inject_edge_case_values(columns, schema, rng):
    edge_cases_by_type = {
        pa.float64(): EDGE_CASE_DOUBLES,
        pa.int32(): EDGE_CASE_INTEGERS,
        pa.string(): EDGE_CASE_STRINGS,
    }
    for field in filter(lambda field: is_attribute(field.name), schema):
        values = columns[field.name]
        edge_cases = edge_cases_by_type[field.type]
        for row_index in np.flatnonzero(rng.random(len(values)) < 0.08):
            values[row_index] = edge_cases[rng.integers(len(edge_cases))]


def _inject_key_skew(table_name, columns, hot_applicant_id, rng):
    if table_name == "application_test":
        columns["sk_id_curr"][0] = hot_applicant_id
    if table_name.startswith("application"):
        return
    hot_keys = {"sk_id_curr": hot_applicant_id}
    if table_name == "bureau_balance":
        hot_keys = {"sk_id_bureau": columns["sk_id_bureau"][0]}
    elif "seq" in columns:
        hot_keys["sk_id_prev"] = columns["sk_id_prev"][0]
    for key, value in hot_keys.items():
        for row_index in np.flatnonzero(rng.random(len(columns[key])) < 1 / 3):
            columns[key][row_index] = value


def _append_edge_case_lines(columns):
    for file_name, lines in EDGE_CASE_CSV_LINES.items():
        for line_no, text in enumerate(lines, start=1):
            row = {
                "seq": max(columns["seq"]) + 1,
                "file_name": file_name,
                "line_no": line_no,
                "line_text": text,
            }
            for name, value in row.items():
                columns[name].append(value)

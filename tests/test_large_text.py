"""Tests for reading files in blocks: quotes across boundaries, multi-line layout detection, line numbers and encodings.

All malformed and unusually encoded text in these tests is synthetic.
"""

import codecs
import gzip
import hashlib
import random
from pathlib import Path

import pytest

from sparkwrangle import sources
from sparkwrangle.plans.recovery import recover_exports
from tests.support import assert_rows, day


def write_files(base_dir: Path, files: dict[str, bytes | str]) -> str:
    for name, content in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(base_dir)


def find_quoted_field_end(text: str, start: int) -> int | None:
    """Scan character by character for the end of the quoted field at ``start``. Return None if not validly quoted."""
    pos = start + len(text[start:]) - len(text[start:].lstrip(" "))
    if text[pos : pos + 1] != '"':
        return None
    pos += 1
    while pos < len(text) and (text[pos] != '"' or text[pos : pos + 2] == '""'):
        pos += 2 if text[pos] == '"' else 1
    rest = text[pos + 1 :].lstrip(" ")
    return (
        len(text) - len(rest)
        if pos < len(text) and (not rest or rest.startswith((",", "\n", "\r\n")))
        else None
    )


def reference_records(text: str) -> list[list[str | None]]:
    records, pos = [], 0
    while pos < len(text):
        records.append([])
        while True:
            end = find_quoted_field_end(text, pos) or pos
            while end < len(text) and not text.startswith((",", "\n", "\r\n"), end):
                end += 1
            field = text[pos:end].strip(" ")
            is_quoted = len(field) > 1 and field[0] == field[-1] == '"'
            records[-1].append(
                (field[1:-1].replace('""', '"') if is_quoted else field) or None
            )
            pos = end + (2 if text.startswith("\r\n", end) else 1)
            if not text.startswith(",", end):
                break
    return records


def make_edge_case_csv_files(count: int) -> dict[str, str]:
    rng = random.Random(3)
    tokens = ['"', '""', ',"', '",', '"\n', "\n", "\r\n", "\r", ",", " ", "я", "ab\n"]
    weights_per_file = ([rng.random() ** 2 for _ in tokens] for _ in range(count))
    texts = (
        "".join(rng.choices(tokens, weights, k=rng.randint(0, 90)))
        for weights in weights_per_file
    )
    return {f"{n}.csv": f"x\n{text}" for n, text in enumerate(texts)}


LAYOUT_CASES = {
    "name;cost, rub, net\na;1\nb;2\n": (";", [], ["name", "cost, rub, net"]),
    "name;cost, rub, net\n": (";", [], ["name", "cost, rub, net"]),
    "Sales, all\nname;cost, rub\n"
    + "a;1,5\n" * 9: (";", ["Sales, all"], ["name", "cost, rub"]),
    "id,tags\n" + "1,x;y\n" * 300: (",", [], ["id", "tags"]),
    "Sales\n\nid,amount\n1,2\n": (",", ["Sales", ""], ["id", "amount"]),
    "Sales;;\nMarch;2023\nid;day;paid\n1;01.03.2023;TRUE\n": (
        ";",
        ["Sales;;", "March;2023"],
        ["id", "day", "paid"],
    ),
    "Sales\n1|2\n3|4\n": ("|", ["Sales"], ["V1", "V2"]),
    "2023-01-01,search,TRUE\n2023-01-02,video,FALSE\n": (",", [], ["V1", "V2", "V3"]),
    "2023-01-01,search,TRUE": (",", [], ["V1", "V2", "V3"]),
    "1,n/a,2023-01-01\n2,5,2023-01-02\n3,6,2023-01-03\n": (",", [], ["V1", "V2", "V3"]),
    "7\n1,2\n3,4\n": (",", [], ["V1"]),
    "channel\t2023-01-01\t2023-01-02\nsearch\t1\t2\n": (
        "\t",
        [],
        ["channel", "2023-01-01", "2023-01-02"],
    ),
    "a,b\nx,y,z\nu,v,w\n": (",", [], ["a", "b"]),
    "name\n" + "Anna\n" * 20 + "Smith, John\n": (",", [], ["name"]),
    'id|note\n1|"' + "a,b\n" * 500 + '"\n': ("|", [], ["id", "note"]),
    'Calls, all\nid|day|a, b, c, d\n1|2023-01-01|"5 inch\n': (
        "|",
        ["Calls, all"],
        ["id", "day", "a, b, c, d"],
    ),
}


def test_recovery_preserves_all_records_and_reports_malformed_rows(spark, tmp_path):
    files = {
        "a.csv": 'Calls\nid;note\n1;"5 inch\n2;"a\nb";3\n\n3;\n',
        "b.csv": "4,7\n5,8\n",
    }
    recovered_df = recover_exports(
        spark, write_files(tmp_path / "in", files), str(tmp_path / "out")
    )
    expected = [
        (3, 1, '"5 inch', None),
        (4, 2, "a\nb", 3),
        (6, 3, None, None),
        (1, 4, "7", None),
        (2, 5, "8", None),
    ]
    assert_rows(recovered_df.drop("path", "separator", "column_names"), expected)
    assert_rows(
        spark.read.parquet(str(tmp_path / "out" / "files")).drop("path"),
        [
            (";", ["Calls"], True, ["id", "note"], ["int", "string", "int"], 3, 1, 1),
            (",", [], False, ["V1", "V2"], ["int", "int"], 2, 0, 0),
        ],
    )
    malformed_df = spark.read.parquet(str(tmp_path / "out" / "damaged")).drop("path")
    assert_rows(malformed_df, [(3, True, '1;"5 inch'), (4, False, '2;"a\nb";3')])


def test_saved_file_is_read_with_explicit_options(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"a.csv": "Отчёт\nДата:Расход;итого\n1:--\n".encode("koi8-r")}
    )
    saved_files = sources.list_saved_files(spark, input_dir)
    df = sources.read_saved_table(
        saved_files, input_dir, encoding="koi8-r", separator=":", skip=1, missing=["--"]
    )
    assert_rows(df, [("a.csv", 2, "Дата", "Расход;итого"), ("a.csv", 3, "1", None)])
    sources.convert_to_utf8(
        saved_files, input_dir, str(tmp_path / "out"), encoding="koi8-r"
    )
    assert (tmp_path / "out" / "a.csv").read_text().startswith("Отчёт")
    with pytest.raises(ValueError, match="folder of their own"):
        sources.convert_to_utf8(saved_files, input_dir, f"{input_dir}/")

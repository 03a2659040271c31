"""Shipped files are imported without changing a comment."""

from __future__ import annotations

import csv
import io

import pytest

from hatelens.plans.imports import SPLITS, import_shipped_files
from hatelens.sources import tables

# Made up for the test: everything that a careless reader changes.
CONTENTS = ["plain", "a, b", 'say "hi"', '"quoted"', '""', '"', "line\nbreak", "carriage\r\nreturn", "lone\rreturn", "back\\slash", "\\", 'end\\"',
            "  outer  ", "\ttab\t", "NA", "null", "#NAME?", "NaN", "-", "é é", "ĐÚNG 👍🏽", "#comment", "x,\n,\"y\"", "", None]


def ship(folder, rows, header="id,content,individual,groups,religion,race,politics"):
    for split in SPLITS:
        text = io.StringIO()
        csv.writer(text, lineterminator="\r\n").writerows(row[:-1] for row in rows if row[-1] == split)
        (folder / f"{split}.csv").write_bytes((header + "\r\n" + text.getvalue()).encode())
    (folder / "slang.txt").write_bytes("ko\tkhông\r\nb c\tbạn có\r\nko\tkhác\r\nalone\r\ntwo\ta\tb\r\n".encode())
    (folder / "stop_words.txt").write_bytes(" và\nThì \n\nthì\nthì".encode())


def test_import_changes_nothing(spark, tmp_path):
    rows = [(i, content, i % 5 - 1, None, 9, 0, 3, SPLITS[i % 3]) for i, content in enumerate(CONTENTS * 3)]
    ship(tmp_path, rows)
    out = str(tmp_path / "tables")
    found = import_shipped_files(spark, str(tmp_path), out)
    assert found.schema == tables.CORPUS_SCHEMA
    assert sorted(map(tuple, found.collect())) == [(i, content or "", *rest) for i, content, *rest in rows]
    assert [tuple(r) for r in tables.slang_terms(spark, out).orderBy("line_no").collect()] == [
        (1, "ko", "không"), (2, "b c", "bạn có"), (3, "ko", "khác"), (4, "alone", None), (5, "two", "a\tb")]
    assert sorted(r.word for r in tables.stop_words(spark, out).collect()) == sorted([" và", "Thì ", "thì", "thì"])


@pytest.mark.parametrize("header,row", [("id,text,individual,groups,religion,race,politics", (1, "a", 0, 0, 0, 0, 0, "train")),
                                        ("id,content,individual,groups,religion,race,politics", (1, "a", "many", 0, 0, 0, 0, "train")),
                                        ("id,content,individual,groups,religion,race,politics", (1, "a", 0, 0, 0, 0, "many", "train"))])
def test_unexpected_layout_is_an_error(spark, tmp_path, header, row):
    ship(tmp_path, [row], header)
    with pytest.raises(Exception, match="CSV header|MALFORMED_RECORD|FAILED_READ_FILE|not a level"):
        import_shipped_files(spark, str(tmp_path), str(tmp_path / "tables"))

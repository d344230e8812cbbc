"""End-to-end tests for the corpus CLI commands. All texts and URLs are synthetic."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from obsflow.llm.cli import main
from obsflow.llm.queries import default_tokenizer_file
from obsflow.llm.warc import read_warc
from obsflow.workspace import CHECKPOINT_SETTING
from tests.support import assert_rows, write_files

ENGLISH = "the weather was fine"
GERMAN = "zwölf kühle nächte"
TABLES = {
    "docs": {
        "doc_id": [1, 2, 3, 4],
        "text": [ENGLISH, ENGLISH, f"{ENGLISH} then", GERMAN],
        "lang": ["en", "en", "en", "de"],
        "source": ["web", "web", "web", "books"],
    },
    "labels": {"doc_id": [1], "toxic": [0]},
    "weights": {"source": ["books"], "weight": [1.0]},
    "vectors": {"vec_id": [1, 2, 3], "embedding": [[0, 0], [1, 0], [5, 5]]},
    "pages": {
        "page_id": [1, 2],
        "url": ["http://short.test/a", "http://good.test/"],
        "html": ["", ""],
    },
    "rules": {"verdict": ["block"], "host": ["bad.test"], "path": ["/"]},
    "moves": {"url": ["http://short.test/a"], "target": ["http://bad.test/b"]},
}
CASES = [
    (
        "filter-urls @/pages @/rules @/out --redirects @/moves",
        "page_id verdict",
        [(1, "block"), (2, "allow")],
    ),
    ("keep-languages @/docs @/docs @/out --languages de", "doc_id", [(4,)]),
    ("score-toxicity @/docs @/labels @/out", "score", [(0.0,)] * 4),
    ("drop-copies @/docs @/out", "doc_id", [(1,), (3,), (4,)]),
    (
        "drop-near-copies @/docs @/out --threshold 0.75 --shingle-words 2",
        "doc_id",
        [(1,), (4,)],
    ),
    (
        "cut-repeats @/docs @/out --min-words 4",
        "text",
        [(ENGLISH,), ("",), ("then",), (GERMAN,)],
    ),
    (
        "search @/vectors @/vectors @/out --top 1 --metric squared_distance",
        "query_id vec_id",
        [(1, 2), (2, 1), (3, 2)],
    ),
    ("mix @/docs @/weights @/out --words 6", "doc_id", [(4,), (4,)]),
]


@pytest.fixture
def run(spark, tmp_path):
    """Write ``TABLES`` as Parquet and return a command runner that replaces ``@`` with their directory."""
    for name, columns in TABLES.items():
        pq.write_table(pa.table(columns), tmp_path / name)
    return lambda command: main(
        [arg.replace("@", str(tmp_path)) for arg in command.split()]
    )


@pytest.mark.parametrize(
    "command, columns, expected", CASES, ids=[case[0].split()[0] for case in CASES]
)
def test_command_writes_output_and_cleans_up_scratch_tables(
    spark, run, tmp_path, command, columns, expected
):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    files_before = set(checkpoint_dir.rglob("*.parquet"))
    run(command)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out").select(*columns.split()), expected
    )
    assert set(checkpoint_dir.rglob("*.parquet")) == files_before


def test_pack(spark, run, tmp_path):
    run(f"pack @/docs {default_tokenizer_file()} @/out --capacity 64")
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out").selectExpr(
            "length(ids)", "size(lengths)"
        ),
        [(4 * 64, 4)],
    )


def test_convert_arc(spark, run, tmp_path):
    write_files(
        tmp_path,
        {"old.arc": "ftp://a.test/ 192.0.2.7 19961104142103 text/plain 4\ntext\n"},
    )
    run("convert-arc @/old.arc @/out")
    assert_rows(
        read_warc(spark, f"{tmp_path}/out").select("url", "payload"),
        [("ftp://a.test/", b"text")],
    )

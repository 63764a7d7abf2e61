"""Test running corpus queries through the CLI."""

from __future__ import annotations

from tests.llm.corpus import create_documents_df
from tests.support import assert_rows_equal
from viatica.llm.__main__ import main
from viatica.session import SQL_DEFAULTS


def test_result_is_saved_or_printed(spark, configure, tmp_path, capsys):
    configure(SQL_DEFAULTS)
    create_documents_df(
        spark, [(1, "Just so"), (2, "just\tso"), (3, "else")]
    ).write.parquet(str(tmp_path / "documents.parquet"))
    main(
        [
            "near_duplicate_documents",
            "--data",
            str(tmp_path),
            "--save",
            str(tmp_path / "groups"),
        ]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "groups")).drop("fingerprint"),
        [(1, 1), (2, 1), (3, 3)],
    )
    main(["document_quality", "--data", str(tmp_path)])
    assert capsys.readouterr().out.count("too_short") == 3

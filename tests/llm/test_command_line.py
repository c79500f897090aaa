import pytest

from breachlake.llm.__main__ import main
from breachlake.llm.queries import BYTE_VOCABULARY
from breachlake.llm.token_files import read_token_files
from tests.llm.corpus import documents, reference_token_ids, generate_prose


def test_job_writes_result_table_and_token_files(spark, tmp_path):
    rows = [(1, generate_prose(1, 30)), (2, None)]
    result_dir = str(tmp_path / "result")
    tokens_dir = str(tmp_path / "tokens")
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    main(
        [
            "exported_token_ids",
            "--source-dir",
            str(tmp_path),
            "--result",
            result_dir,
            "--output-dir",
            tokens_dir,
        ]
    )
    expected = {
        doc_id: len(reference_token_ids(BYTE_VOCABULARY, text)) + 1
        for doc_id, text in rows
    }
    for df in (spark.read.parquet(result_dir), read_token_files(spark, tokens_dir)):
        assert dict(df.select("doc_id", "n_tokens").collect()) == expected


def test_help_includes_job_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "source_mix How many words" in " ".join(capsys.readouterr().out.split())

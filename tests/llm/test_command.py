from eventkeep.llm import __main__ as command
from tests.llm.corpora import write_documents
from tests.support import collect_column


def test_cli_writes_query_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command, "build_session", lambda master: spark)
    output_path = str(tmp_path / "output")
    command.main(
        ["document_shards", write_documents(tmp_path, ["a", "bc"]), output_path]
    )
    assert collect_column(spark.read.parquet(output_path), "size") == [9, 10]

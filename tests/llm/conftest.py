import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, add_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    """Documents with nulls, blank and long texts, ties, duplicate rows and IDs, and column conflicts."""
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    add_conflicting_columns(documents(spark, EDGE_CASE_ROWS)).repartition(
        2
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark):
    return add_conflicting_columns(documents(spark, []))

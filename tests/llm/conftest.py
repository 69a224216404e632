import pytest


@pytest.fixture(scope="session")
def docs(spark):
    """Build documents from texts; ids count from 0. All texts in these tests are made up."""
    def build(*texts, source="a"):
        rows = [(i, text, source, "clashing") for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id bigint, text string, source string, size string").repartition(2)

    return build

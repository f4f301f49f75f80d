import pytest
from pyspark.sql import types as T


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) pairs, with the columns of a corpus."""
    schema = T.StructType([
        T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType())])

    def build(rows):
        return spark.createDataFrame(
            [(i, t, "en", "made", None if t is None else len(t)) for i, t in rows], schema)

    return build

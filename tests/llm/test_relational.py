import pytest

from tests.helpers import LARGE_INPUT_CONFIG
from tests.llm.support import collect_by_key
from tillwatch import settings
from tillwatch.llm.relational import deduplicate_by_key

NO_BROADCAST_CONFIG = {**LARGE_INPUT_CONFIG, settings.BROADCAST_BYTES: 0}


@pytest.mark.parametrize(
    "sizes", [{}, NO_BROADCAST_CONFIG], ids=["broadcast", "shuffled"]
)
def test_deduplicate_keeps_max_row_per_key_with_arbitrary_columns(
    spark, configure, sizes
):
    configure(sizes)
    df = spark.range(3000, numPartitions=3).selectExpr(
        "CASE WHEN id < 1500 THEN 0 WHEN id < 2990 THEN id END AS doc_id",
        "array(map('parity', id % 2)) AS `meta.tags`",
        "parse_json('{}') AS `odd``name`",
        "-id AS _rank",
        "'clash' AS _whole",
        "int(NULL) AS _n_rows",
    )
    result_df = deduplicate_by_key(df, "doc_id")
    assert result_df.dtypes == df.dtypes
    retained_ids = {
        doc_id: -row["_rank"]
        for doc_id, row in collect_by_key("doc_id", result_df).items()
    }
    assert retained_ids == {0: 1} | {n: n for n in range(1500, 2990)}

import pytest

from touchline.plans import jobs


@pytest.mark.parametrize(
    "job, table, column",
    [
        (jobs.typed_events, "app_clickstream", "attributes"),
        (jobs.typed_purchases, "purchase_ledger", "isConfirmed"),
    ],
)
def test_a_table_without_a_column_fails_by_name(spark, tiny, tmp_path, job, table, column):
    spark.read.parquet(f"{tiny}/{table}.parquet").drop(column).write.parquet(f"{tmp_path}/{table}.parquet")
    with pytest.raises(Exception, match=column):
        job(spark, str(tmp_path)).collect()

from shoplens.plans import metrics, sql_statement
from tests.oracle import duck, same_rows, sf_dir, spark_rows


def test_daily_kpis_matches_sql(spark, data_dir):
    folder = sf_dir(data_dir, "sf0.01")
    got = spark_rows(metrics.daily_kpis(spark, folder))
    same_rows(got, duck(folder, sql_statement("daily_kpis")))


def test_daily_kpis_on_odd_rows(spark, data_dir):
    folder = sf_dir(data_dir, "odd")
    got = spark_rows(metrics.daily_kpis(spark, folder))
    same_rows(got, duck(folder, sql_statement("daily_kpis")))

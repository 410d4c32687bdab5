"""Gap-free numbering equals a plain sort, for random keys with ties and NULLs."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplens.operators.keys import assign_keys

rows_strategy = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(-5, 5)), st.integers(0, 10_000)),
    min_size=0,
    max_size=60,
    unique_by=lambda r: r[1],
)


@settings(max_examples=6, deadline=None)
@given(rows=rows_strategy, base=st.integers(0, 1000), buckets=st.integers(1, 9))
def test_numbering_matches_python_sort(spark, rows, base, buckets):
    df = spark.createDataFrame(rows, "k INT, ref BIGINT").repartition(3)
    order = [F.col("k").asc_nulls_last(), F.col("ref")]
    got = dict(
        (r["ref"], r["id"])
        for r in assign_keys(df, order, base, "id", partitions=buckets).collect()
    )
    expected = sorted(rows, key=lambda r: (r[0] is None, r[0] if r[0] is not None else 0, r[1]))
    assert got == {ref: base + i + 1 for i, (_, ref) in enumerate(expected)}

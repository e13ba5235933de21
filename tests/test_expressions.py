import hashlib

import pytest

from lakeforge.plans import expressions as X
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("name", ["fn_date_buckets", "fn_date_arithmetic", "fn_clock", "fn_dimension_hash",
                                  "fn_math", "fn_null_and_membership", "fn_array_pick", "fn_sale_hash",
                                  "fn_casts"])
def test_matches_sql(spark, duck, data_root, name):
    assert_same_rows(getattr(X, name)(spark, data_root), duck, getattr(X, name.upper() + "_SQL"))


def test_strings(spark, data_root):
    for r in X.fn_strings(spark, data_root).collect():
        assert r.full_name is None or r.full_name.count(" ") >= 1
        assert r.label.endswith(f"#{r.id}")


def test_casts(spark, data_root):
    rows = X.fn_casts(spark, data_root).collect()
    raw = {r.seq: r for r in spark.read.parquet(data_root + "/book_submissions.parquet").collect()}
    for r in rows:
        text = raw[r.seq].publication_year
        stripped = text.strip() if text is not None else None
        ok = stripped is not None and stripped.lstrip("+-").isdigit() and stripped.lstrip("+-").isascii()
        assert (r.year is not None) == ok
        if ok:
            assert r.year == int(stripped) and r.year_text == str(int(stripped))


def test_random_draws_independent_of_partitioning(spark, data_root):
    a = X.fn_random_draws(spark, data_root).collect()
    b = X.fn_random_draws(spark, data_root).repartition(5).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    u = [r.uniform for r in a]
    assert 0.45 < sum(u) / len(u) < 0.55
    assert all(1 <= r.one_to_hundred <= 100 for r in a)


def test_dimension_hash_text(spark, data_root):
    row = X.fn_dimension_hash(spark, data_root).orderBy("seq").first()
    feed = spark.read.parquet(data_root + "/customer_updates.parquet").orderBy("seq").first()
    text = ",".join([str(feed.customer_id)] + [v if v is not None else "nan" for v in feed[2:]])
    assert row.customer_hash == hashlib.md5(text.encode()).hexdigest()

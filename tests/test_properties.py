"""Property tests on small generated inputs, including nulls, replays and hot keys."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakeforge.operators.ordinal import number_within_groups
from lakeforge.operators.validation import OUTCOME, conform, keep_lowest_seq

AS_OF = dt.datetime(2026, 7, 1)
SPEC = dict(key="k", attrs=["a", "b"], hash_col="h", sk_col="sk")
FEED_SCHEMA = "seq bigint, k bigint, a string, b string"

values = st.sampled_from(["x", "y", " x", None])
feed_rows = st.lists(st.tuples(st.integers(1, 3), values, values), min_size=1, max_size=25)
slow = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@slow
@given(groups=st.lists(st.sampled_from([1, 1, 1, 2, 3, None]), min_size=1, max_size=60),
       slices=st.integers(1, 9))
def test_numbering_is_gapless_for_any_slicing(spark, groups, slices):
    rows = [(g, i * 7 % 101 + i * 1000) for i, g in enumerate(groups)]
    df = spark.createDataFrame(rows, "g bigint, id bigint")
    got = {(r.g, r.id): r.n for r in number_within_groups(df, ["g"], "id", "n", slices=slices).collect()}
    for g in set(groups):
        ids = sorted(i for gg, i in rows if gg == g)
        assert [got[(g, i)] for i in ids] == list(range(1, len(ids) + 1))


@slow
@given(rows=st.lists(st.tuples(values, values), min_size=1, max_size=30))
def test_keep_lowest_seq_keeps_one_per_key(spark, rows):
    df = spark.createDataFrame([(i + 1, a, b) for i, (a, b) in enumerate(rows)], "seq bigint, a string, b string")
    tagged = keep_lowest_seq(conform(df, {"a": "string", "b": "string"}, "seq", "batch"), "dup", ["a", "b"], "seq")
    kept = sorted(r.seq for r in tagged.where(f"{OUTCOME} IS NULL").collect())
    firsts, seen = [], set()
    for i, key in enumerate(rows):
        if key not in seen:
            firsts.append(i + 1)
            seen.add(key)
    assert kept == firsts
    assert tagged.count() == len(rows)


def model_textbook(rows, key, attrs, stored_current=None):
    """Row-by-row textbook SCD2: a complete row is a new version when it differs from the key's last one."""
    last = dict(stored_current or {})
    inserted = []
    for r in sorted(rows, key=lambda r: r["seq"]):
        vals = tuple(r[a] for a in attrs)
        if any(v is None for v in vals):
            continue
        if last.get(r[key]) != vals:
            inserted.append(r["seq"])
            last[r[key]] = vals
    return inserted, last

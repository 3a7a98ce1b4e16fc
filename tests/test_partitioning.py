"""Results do not depend on how the input is partitioned."""

from hypothesis import given, settings
from hypothesis import strategies as st

from streamtally.operators import popularity, words
from streamtally.operators.behavior import scored_messages
from streamtally.plans import inputs
from streamtally.sources.topics import decode_records, distinct_records


@settings(max_examples=4, deadline=None)
@given(st.integers(min_value=1, max_value=13))
def test_counts_and_totals_ignore_partitioning(spark, small_dir, n):
    records = inputs.word_records(spark, small_dir)
    base = {r.word: r.n for r in words.totals(distinct_records(decode_records(records))).collect()}
    again = {r.word: r.n for r in words.totals(distinct_records(decode_records(records.repartition(n)))).collect()}
    assert base == again
    behavior = inputs.behavior_records(spark, small_dir)
    seed = inputs.seed_totals(spark, small_dir)
    a = {r.page_id: r.score for r in popularity.seeded_totals(scored_messages(behavior), seed).collect()}
    b = {r.page_id: r.score for r in popularity.seeded_totals(scored_messages(behavior.repartition(n)), seed).collect()}
    assert a.keys() == b.keys()
    assert all(abs(a[k] - b[k]) <= 1e-9 * max(1.0, abs(a[k])) for k in a)

"""A corpus too large for the filters that spare shuffles gets the same results as a small one."""

from functools import partial

from bankloom.llm import plans, repeated_lines
from bankloom.operators import key_filters
from bankloom.session import run_concurrently
from tests.support.frames import to_multiset

FILTERING_PLANS = (
    plans.exact_duplicates,
    plans.near_duplicates,
    plans.repeated_lines,
    plans.nearest_neighbours,
)


def test_results_do_not_depend_on_filters_of_bounded_size(
    spark, data_dirs, monkeypatch
):
    def result_of(plan):
        return plan.__name__, to_multiset(plan(spark, data_dirs["sf0.01"]))

    def results():
        return dict(
            run_concurrently(
                spark, [partial(result_of, plan) for plan in FILTERING_PLANS]
            )
        )

    filtered = results()
    monkeypatch.setattr(key_filters, "USELESS_KEYS_PER_WORD", -1)
    monkeypatch.setattr(repeated_lines, "MAX_SHIPPED_FILTER_BYTES", 0)
    assert key_filters.KeyFilter.of(spark.range(0), "id").words is None
    assert [
        name for name, rows in results().items() if not rows or rows != filtered[name]
    ] == []

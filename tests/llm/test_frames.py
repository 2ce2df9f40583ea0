from collections import Counter

import pytest

from weirhouse.llm.frames import maybe_among, surely_not_among


@pytest.mark.parametrize(
    "wanted", [range(0), range(0, 20_000, 7)], ids=["no keys", "some keys"]
)
def test_membership_filters_are_complementary_with_few_false_positives(frame, wanted):
    keys = [*range(20_000), 7, 8, None, None]
    df, lookup_df = (
        frame(zip(values), "key long") for values in (keys, [*wanted, None])
    )
    matched, unmatched = (
        Counter(row.key for row in filter_fn(df, lookup_df, "key").collect())
        for filter_fn in (maybe_among, surely_not_among)
    )
    assert matched + unmatched == Counter(keys) and unmatched[None] == 2
    assert not set(unmatched) & set(wanted) and len(set(matched) - set(wanted)) < 10

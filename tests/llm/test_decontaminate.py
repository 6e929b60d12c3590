import math
from itertools import combinations

from vitrine.llm import decontaminate
from vitrine.llm.decontaminate import LEAST_EQUAL, MASKS, SPAN, WINDOW


def test_a_seed_fits_between_all_allowed_replacements():
    for size in range(SPAN, WINDOW + 1):
        seeds = [{k + at for k, c in enumerate(mask) if c == "1"} for mask in MASKS for at in range(size - SPAN + 1)]
        for replaced in combinations(range(size), size - math.ceil(LEAST_EQUAL * size)):
            assert any(seed.isdisjoint(replaced) for seed in seeds), (size, replaced)


def test_short_item_with_three_replaced_words(spark, make_docs, words):
    item = words(15).split()
    placements = list(combinations(range(15), 3))
    rows = [(k, " ".join("other" if at in replaced else w for at, w in enumerate(item))) for k, replaced in enumerate(placements)]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert decontaminate.find_passages(make_docs(rows), benchmark).count() == len(placements)

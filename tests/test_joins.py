from vitrine.operators.joins import hot_keys, lookup_join


def _frames(spark):
    # Made-up sales: business B0 holds a third of the rows; some keys are null or unknown.
    fact = [(f"T{i}", "B0" if i % 3 == 0 else (None if i % 17 == 0 else f"B{i % 50}")) for i in range(3000)]
    dim = [(f"B{i}", f"name {i}") for i in range(40)]
    return (spark.createDataFrame(fact, "transaction_id string, business_id string"),
            spark.createDataFrame(dim, "business_id string, nome string"))


def test_hot_keys_are_bounded_and_found(spark):
    fact, _ = _frames(spark)
    assert hot_keys(fact, "business_id", 0.2) == ["B0"]
    assert len(hot_keys(fact, "business_id", 0.01)) <= 101


def test_split_join_equals_plain_join(spark):
    fact, dim = _frames(spark)
    expected = {how: sorted(map(tuple, fact.join(dim, "business_id", how).collect()), key=str)
                for how in ("inner", "left", "left_semi", "left_anti")}
    spark.conf.set("vitrine.broadcast.maxBytes", "0")
    spark.conf.set("vitrine.join.hotShare", "0.05")
    try:
        for how, rows in expected.items():
            got = sorted(map(tuple, lookup_join(fact, dim, "business_id", how).collect()), key=str)
            assert got == rows, how
    finally:
        spark.conf.unset("vitrine.broadcast.maxBytes")
        spark.conf.unset("vitrine.join.hotShare")

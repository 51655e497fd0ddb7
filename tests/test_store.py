from edgewise.sources.store import TableStore


def test_versions_notes_and_drop(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "s"))
    assert store.read("t") is None and not store.exists("t")
    a = spark.createDataFrame([(1,)], "x long")
    b = spark.createDataFrame([(2,), (3,)], "x long")
    store.write("t", a, note="batch=0")
    store.write("t", b, note="batch=1")
    assert sorted(r["x"] for r in store.read("t").collect()) == [2, 3]
    assert store.note("t") == "batch=1"
    store.drop("t")
    assert store.read("t") is None
    # A table can be written again after a drop.
    store.write("t", a)
    assert [r["x"] for r in store.read("t").collect()] == [1]


def test_reading_while_replacing_the_same_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "s"))
    store.write("t", spark.createDataFrame([(1,), (2,)], "x long"))
    current = store.read("t")
    # The new version is computed from the current one and stored beside it.
    store.write("t", current.selectExpr("x * 10 AS x"))
    assert sorted(r["x"] for r in store.read("t").collect()) == [10, 20]


def test_read_all_unions_current_batch_tables(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "s"))
    assert store.read_all("sink") is None
    store.write("sink/epoch=0", spark.createDataFrame([(1,)], "x long"))
    store.write("sink/epoch=1", spark.createDataFrame([(2,)], "x long"))
    store.write("sink/epoch=1", spark.createDataFrame([(3,)], "x long"))
    store.write("other/epoch=0", spark.createDataFrame([(9,)], "x long"))
    assert sorted(r["x"] for r in store.read_all("sink").collect()) == [1, 3]

from panelkit.streaming.upsert import arrival_waves


def test_every_row_arrives_once(spark):
    rows = spark.createDataFrame([(k, None if k % 5 == 0 else k) for k in range(40)], "id int, arrived long")
    for waves in (1, 2, 4):
        parts = [[r["id"] for r in part.collect()] for part in arrival_waves(rows, "arrived", waves)]
        assert sorted(sum(parts, [])) == list(range(40)) and set(range(0, 40, 5)) <= set(parts[0])

"""How posted price files are dealt into batches."""

from wattlake.streaming.rt_prices import ingest_rt_price_files, read_rt_table

HEADER = "delivery_date,delivery_hour,delivery_interval,settlement_point_name,settlement_point_type,settlement_point_price,dst_flag"


def test_many_small_files_are_one_batch(spark, tmp_path):
    """The files each hold one interval, so batches of a fixed number of files would rewrite the same day again."""
    landing = tmp_path / "landing"
    landing.mkdir()
    for day in (1, 2, 3):
        for slot in range(96):
            hour, interval = slot // 4 + 1, slot % 4 + 1
            name = f"rt_spp.2024110{day}.{hour - 1:02d}{interval * 15 - 1:02d}05.prices.csv"
            (landing / name).write_text(f"{HEADER}\n11/0{day}/2024,{hour},{interval},NODE_A,RN,{slot}.5,N\n")
    table, state = f"{tmp_path}/table", f"{tmp_path}/state"
    assert ingest_rt_price_files(spark, str(landing), table, state) == 1
    assert ingest_rt_price_files(spark, str(landing), table, state) == 0
    got = read_rt_table(spark, table).collect()
    assert len(got) == 288
    assert {row["price"] for row in got} == {slot + 0.5 for slot in range(96)}

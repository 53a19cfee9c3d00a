from pyspark.sql.functions import lit

from tallyhouse.operators.skew import find_hot_groups


def test_sample_is_cached_until_table_changes(huge, tmp_path, monkeypatch):
    table_dir = str(tmp_path)
    dataframe_cls = type(huge.range(0))
    sample_calls = []
    original_sample = dataframe_cls.sample

    def sample_spy(df, **options):
        sample_calls.append(options)
        return original_sample(df, **options)

    def append_group(key: int) -> None:
        huge.range(90).withColumn("key", lit(key)).write.mode("append").parquet(
            table_dir
        )

    def get_hot_group_sizes(*columns: str, where: str = "true") -> list[int]:
        df = huge.read.parquet(table_dir).filter(where).selectExpr("key", *columns)
        return list(find_hot_groups(df, ["key"]).sizes.values())

    monkeypatch.setattr(dataframe_cls, "sample", sample_spy)
    append_group(1)
    assert (
        get_hot_group_sizes()
        == get_hot_group_sizes("id")
        == get_hot_group_sizes("id + 1 AS next")
        == [90]
    )
    assert len(sample_calls) == 1
    assert get_hot_group_sizes(where="id < 30") == [30]
    append_group(2)
    assert get_hot_group_sizes() == [90, 90]


def test_plans_differing_in_one_literal_do_not_share_cached_hot_groups(huge):
    def get_hot_key_hashes(key_expr: str) -> set[int]:
        df = huge.range(90).selectExpr(f"if(id % 3 = 0, {key_expr}, id) AS key")
        return set(find_hot_groups(df, ["key"]).sizes)

    assert len(get_hot_key_hashes("NULL") | get_hot_key_hashes("0")) == 2

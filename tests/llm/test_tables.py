from pathlib import Path

import pytest

from customer_value.llm.tables import keep, removing_kept, write_table


def folder_of(df):
    return Path(df.inputFiles()[0].removeprefix("file:")).parent


def test_kept_tables_go_at_the_end_of_the_block(spark, tmp_path):
    outside = keep(spark.range(3))
    with removing_kept(spark):
        first = folder_of(keep(spark.range(5)))
        with removing_kept(spark):
            inner = folder_of(keep(spark.range(7)))
        assert first.exists() and not inner.exists()
        result = write_table(keep(spark.range(9)), str(tmp_path / "result"))
    assert not first.exists()
    assert result.count() == 9 and outside.count() == 3


def test_kept_tables_go_after_a_failure(spark):
    with pytest.raises(RuntimeError), removing_kept(spark):
        made = folder_of(keep(spark.range(5)))
        raise RuntimeError("stage failed")
    assert not made.exists()
